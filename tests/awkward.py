"""Input tables randomly generated from edge cases. All data, including the corrupted text, is synthetic.

Low-cardinality values and timestamps on exact boundaries make ties and key collisions far more common than in real data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from tests.rows import crash_id, march_datetime, version

SIGNATURES = [
    *["loom::PaneTree::Relayout()"] * 6,
    *(
        None,
        "",
        " ",
        "a | b",
        'say "hi", twice',
        "hang | Await_it",
        "memset",
        "x\ny",
        "back\\slash",
        "é",
        "😀",
        "\uffff",
    ),
]
VERSIONS = [
    *["11.0"] * 12,
    "10.0.1",
    "5.1pre",
    "12.0b1",
    "11",
    "11.0.0pre",
    "11.0.0.1",
    "4.*",
    "3+",
    "",
    "1.0-x",
    "1." + "9" * 19,
    "1/2",
]
OPERATING_SYSTEMS = [
    *[("Windows NT", "6.1.7601")] * 8,
    ("Mac OS X", "10.6.8"),
    ("mac", "1000.1"),
    ("windows nt", "7.1000"),
    ("", ""),
    (None, "1"),
    ("Ørvix/2", None),
    *(
        (" Linux\t", " 0.0.0 Linux 2.6.32. i686 x86_64 "),
        ("Linux", "0.0.0 linux\n3.1"),
        ("Linux", "0.0.0 Linux 3 i686"),
    ),
]
URLS = [
    None,
    "",
    "about:blank",
    "app://",
    "app:",
    "http:/one",
    "no scheme",
    "file:///a/",
    " http://a.example/x//?q=/ ",
    "http://user:made-up@a.example/",
    "https://b.a.example:80/p;1",
    "http://xa.example",
    "http://a.example?q=1/2",
]
FUNCTION_NAMES = [
    "",
    "",
    "f( *s , &n)",
    "f<3, 4u,5>(a,b)",
    "vm_Interpret(x)",
    "memcpy",
    "pool_free",
    "Throw",
    "_deadcall",
    "Call",
    "Paired",
    "it's",
    "a|b",
    "Long" * 40 + "_free",
    " padded ",
    "g(a)(b) const",
    "ü(",
    "unsigned INT",
    "ſfree",
]
SOURCE_PATHS = [
    "",
    "",
    "/a/b/c.cpp",
    "c:\\a/b\\d/e.cpp\\/",
    "hg:code.example/x/y:dir/f.c:12ab",
    "git:nowhere:f.c:",
    "a:b:c",
    "/",
]
HEADER_LINES = [
    "OS|Windows NT|6.1",
    " OS | Linux | ",
    "OS||",
    "OS|short",
    "os|lower|case",
    "junk",
    "OS|" + "n" * 120 + "|1",
    "CPU|x86|model|2",
    "CPU|x86|model|2",
    "CPU|arm|",
    "CPU||info|4",
    "CPU| amd64 || 8 |extra",
    "Crash|FAULT|0x0|0",
    "Crash|FAULT|0x0| 01 ",
    "Crash||",
    "Crash|R|0x1|x",
    *(
        "Module|a.dll|1.0|a.pdb|A1|0x1|0x2|1",
        "Module|a.dll|2.0|a.pdb|A2",
        "Module|A.DLL||",
        " Module | d2d1.dll | 1 | p | D ",
    ),
    *(
        "Module||1|p|E",
        "Module|two",
        "Modules|x|y",
        "Module|d2dlite|||",
        "Module|NPSWF32.dll||p|FLASH1",
        "Module|NPSWF32.dll|",
    ),
    *(
        "Module|libflashplayer1.2.so||",
        "Module|libflashplayer.so||p|FLASH1",
        "Module|Flash Player-10||",
        "Module|Flashy|9|",
    ),
]
LOOKUPS = [
    *({"kind": "irrelevant", "entry": entry} for entry in ("Throw", "@0x[1-9]")),
    *(
        {"kind": "prefix", "entry": entry}
        for entry in ("mem(cpy|set)", ".*_free", "_deadcall")
    ),
    {"kind": "line_number", "entry": "vm_Interpret"},
    {"kind": "sentinel", "entry": "_deadcall"},
    {"kind": "sentinel", "entry": "Call", "title": "Paired"},
    {"kind": "flash_debug_id", "entry": "FLASH1", "entry_version": "9.9"},
    {"kind": "mac_debug_id", "entry": "A1", "title": "first edition"},
    {"kind": "addon_local", "entry": "a@x"},
    {"kind": "addon_site", "entry": "a@x", "title": "Site A"},
    {
        "kind": "addon_site",
        "entry": "b|c",
        "title": "B",
        "url": "http://b.example",
        "entry_version": "2",
    },
    {
        "kind": "source_link",
        "entry": "hg:code.example",
        "url": "http://code.example/{repo}/{revision}/{file}#{line}",
    },
    {"kind": "product", "entry": "quillon", "title": "Quillon", "entry_version": "5.0"},
    {"kind": "product", "entry": "other", "title": "Other"},
]


def _make_builds(*build_ids: int | None) -> list[dict]:
    return [
        {"build_id": build_id, "platform": f"p{index}"}
        for index, build_id in enumerate(build_ids)
    ]


CATALOG = [
    version(
        1, "manual", branch="1.9", throttle=Decimal("12.5"), end_date=date(2024, 5, 13)
    ),
    version(
        2,
        "manual",
        "10.0.1",
        branch="1.8",
        start_date=date(2024, 3, 18),
        end_date=date(2024, 3, 24),
        throttle=None,
    ),
    version(3, "manual", "5.1pre", build_type="Nightly", throttle=Decimal(0)),
    version(4, "manual", "11", ignored=None),
    version(5, "manual", "1.0-x", build_type="Nightly", start_date=date(2024, 1, 18)),
    version(6, "feed", builds=_make_builds(20240301000000, 20240301000000)),
    version(7, "feed", product_name="QUILLON", featured=True),
    version(
        8,
        "feed",
        "11.0b2",
        release_version="11.0",
        build_type="Beta",
        beta_number=2,
        builds=_make_builds(7, None, 0),
    ),
    version(
        9,
        "feed",
        "11.0b3",
        release_version="11.0",
        build_type="Beta",
        beta_number=3,
        builds=_make_builds(7, 8),
    ),
    version(
        10,
        "feed",
        "11.0(beta)",
        release_version="11.0",
        build_type="Beta",
        beta_number=999,
        builds=[],
    ),
    version(11, "feed", "10.0.1", start_date=None),
    version(12, "feed", "11", build_type=None),
    version(13, "feed", "4.*", build_type="Aurora"),
]


class _RandomDataGenerator(Random):
    def one(self, *choices: object) -> object:
        return self.choice(choices)

    def moment(self) -> datetime:
        day = march_datetime(1) + timedelta(
            days=self.one(3, 5, 9, 10, 17, 23, 24, 30, 31)
        )
        minutes = self.one(0, 0, 12, 30, 60, 90, 150, 22 * 60, 23 * 60 + 30)
        micros = self.one(0, 0, 1, -1)
        return day + timedelta(minutes=minutes, microseconds=micros)

    def after(
        self, start_time: datetime, *offsets_seconds: float | None
    ) -> datetime | None:
        offset = self.choice(offsets_seconds)
        return None if offset is None else start_time + timedelta(seconds=offset)

    def stack_text(self) -> str | None:
        lines = [
            *self.choices(HEADER_LINES, k=self.randrange(9)),
            *self.one([], *[["Crash|FAULT|0x0|1"]] * 3),
        ]
        lines.append(self.one("", "", "", " \t", "\r", "no blank line"))
        for thread in self.choices(
            ["0", "1", "1", " 01", "1 ", "1234567890"], k=self.randrange(5)
        ):
            for depth in range(self.one(*[1, 2, 3, 5] * 12, 35, 112, 150)):
                fields = [
                    self.one("", "App.DLL"),
                    self.choice(FUNCTION_NAMES),
                    self.choice(SOURCE_PATHS),
                    self.one("", "7"),
                ]
                lines.append(
                    "|".join(
                        [
                            thread,
                            str(depth),
                            *fields,
                            self.one("0x0", "0x5", " 0x6 ", ""),
                        ]
                    )
                )
                lines += self.one(*[[]] * 20, [""], ["junk"])
        return self.one(
            *[self.one("\n", "\n", "\r\n").join(lines) + self.one("", "\n")] * 15,
            "",
            None,
        )

    def report(self, report_id: int) -> dict:
        processed_at = self.moment()
        base_fields = {
            "report_id": report_id,
            "uuid": self.one(
                *[crash_id(report_id, processed_at.day)] * 9, crash_id(report_id, 32)
            ),
            "date_processed": processed_at,
            "completed_datetime": self.after(
                processed_at,
                0,
                5,
                7920,
                7921,
                9000,
                10800,
                604800,
                604801,
                -900000,
                None,
            ),
            "client_crash_date": self.after(
                march_datetime(10, 2, 30), 0, 0, 60, 61, 121.5, None
            ),
            "uptime": self.one(None, 0, 59, 60, 120, 2**31 - 1),
            "install_age": self.one(None, 0, 60, 61, -(2**31)),
            "product": "Quillon",
            "version": "11.0",
            "signature": SIGNATURES[0],
            "os_name": "Windows NT",
            "success": self.one(True, False, None),
            "release_channel": self.one(
                "release",
                "release",
                None,
                "",
                "BETA",
                "beta",
                "Aurora",
                "nightly",
                "nightly-x",
            ),
            "hangid": self.one(
                None, None, None, "", f"h{self.randrange(40)}", f"h{self.randrange(40)}"
            ),
            "process_type": self.one(
                None, None, None, "", "plugin", "plugin", "Plugin", "content", "Browser"
            ),
            "email": self.one(
                None,
                "",
                "a@b.c",
                "a@b",
                "A@b.cd",
                " a@b.cd",
                "out@x.example",
                "told@x.example",
            ),
            "user_comments": self.one(None, None, "", ' a\tb\r\n"c" \\N '),
            "addons": self.one(None, [], *[self.addons()] * 4),
            "addons_checked": self.one(None, True, False),
            "plugin_filename": self.one(None, "", "np.dll", "Lib.so"),
            "plugin_name": self.one(None, "", "A Player"),
            "build_date": self.one(None, march_datetime(1), march_datetime(1, 23, 59)),
            "dump": self.stack_text(),
        }
        overrides = {
            "product": self.one(*["Quillon"] * 8, "quillon", "Pipwren"),
            "version": self.choice(VERSIONS),
            "build": self.one(
                None,
                "",
                "7",
                "007",
                "8",
                "0",
                "x",
                "9" * 19,
                "20240317",
                f"{processed_at:%Y%m%d}01",
            ),
            "signature": self.choice(SIGNATURES),
            "reason": self.one(None, "R", "R", ""),
            "url": self.choice(URLS),
            "cpu_name": self.one(None, "x86"),
            "cpu_info": self.one(None, "x86"),
            **dict(
                zip(
                    ("os_name", "os_version"),
                    self.choice(OPERATING_SYSTEMS),
                    strict=True,
                )
            ),
        }
        return base_fields if report_id % 3 == 0 else base_fields | overrides

    def addons(self) -> list[dict]:
        addon_ids = self.choices(["a@x", "A@X", "b|c", "", None], k=self.randrange(4))
        return [
            {"addon_id": addon_id, "addon_version": self.one(None, "", "1", "2")}
            for addon_id in addon_ids
        ]

    def submission(self, receipt_id: int) -> dict:
        timestamps = (
            None,
            "",
            "1710000000",
            1710000060,
            "17100000001",
            "0",
            "9999999999",
            "-5",
            "1.5",
            " 1",
        )
        field_choices = {
            "ProductName": (
                "Quillon",
                "Quillon",
                "Pipwren",
                "Tarnmail",
                "quillon",
                "",
                None,
                "P" * 40,
            ),
            "Version": ("11.0", "11.0", "11.0b2", "b1.0", 11.5, "", None),
            "BuildID": (
                "2024030123",
                "2024030124",
                "2024023000",
                "1899010100",
                "20240301",
                "x" * 20,
            ),
            "submitted_timestamp": (
                "2024-03-10T02:30:00",
                "2024-03-24T23:59:59.999999",
                "2024-03-11T00:00:00.5",
                "2024-02-30T00:00:00",
                "2024-03-12 10:00:00",
                "2024-03-12T10:00:00Z",
            ),
            **dict.fromkeys(
                ("CrashTime", "StartupTime", "InstallTime", "SecondsSinceLastCrash"),
                timestamps,
            ),
            "timestamp": (1710000123.25, "1710000124", "soon"),
            "Comments": ("", "\n", ':1, "x": 2}', "c" * 600),
            "ReleaseChannel": ("", "beta", "Beta", None),
            "EMCheckCompatibility": ("TRUE", True, "no"),
            "HangID": ("", " ", "h"),
            "ProcessType": (
                "plugin",
                "Plugin",
                "content",
                "default",
                "",
                "a very long type",
            ),
            "PluginName": ("", "P", "p"),
            "Add-ons": ("", ",", "a:1,b,:,c:2:3,a:1", "i" * 120 + ":1"),
        }
        form = json.dumps(
            {
                key: self.choice(options)
                for key, options in field_choices.items()
                if self.random() < 0.85
            }
        )
        valid_id = crash_id(self.randrange(250), 11)
        return {
            "receipt_id": receipt_id,
            "uuid": self.one(
                *[valid_id] * 10,
                f"bp-{valid_id}",
                f"bp-bp-{valid_id}",
                f"{valid_id}\n",
                crash_id(1, 32),
                "",
                None,
            ),
            "store": self.one(
                "primary", "primary", "fallback", "orphan", "inbox", "Primary"
            ),
            "received_at": self.moment(),
            "meta_json": self.one(
                *[form] * 30,
                form[:-1],
                f"{form} x",
                f"[{form}]",
                f"{form},{form}",
                "{}",
                "null",
                "",
                None,
            ),
            "dump": self.one(None, b"", b"x" * self.randrange(50)),
        }

    def job(self, job_id: int) -> dict:
        queued_at = march_datetime(25) + timedelta(
            minutes=self.one(-10, 0, 5, 7, 10, 10075, 10080, 10085)
        )
        return {
            "job_id": job_id,
            "uuid": crash_id(job_id, 11),
            "processor_id": self.one(None, 1, 1, 2, 3),
            "queued_at": self.after(queued_at, 0, 0, 1e-6, None),
            "started_at": self.after(queued_at, 1.5, None),
            "completed_at": self.after(
                queued_at, -400, 0, 60, 300, 300.000001, 600, 1500, None
            ),
        }

    def usage(self) -> dict:
        return {
            "adu_date": self.one(
                None, *(date(2024, 3, day) for day in (5, 15, 16, 17, 19, 25, 26))
            ),
            "product_name": self.one("Quillon", "Quillon", "QUILLON", None),
            "product_version": self.one("11.0", "11.0", "10.0.1", "5.1PRE", "11", None),
            "build": self.one(None, "7", "007", "8", "x"),
            "build_channel": self.one("release", "Release", "BETA", None),
            "product_os_platform": self.one(
                "Windows", "Windows", "macOS", "Linux", "Other", None
            ),
            "product_os_version": self.one("6.1", "7601", "", None),
            "adu_count": self.one(None, 0, 10, 2**31 - 1),
        }

    def bug(self, bug_id: int, hour: int) -> dict:
        signature_entries = (
            self.one("[@ {} ]", "[@{}]", "[@ {}", "[@ [@ {} ]").format(signature)
            for signature in self.choices(SIGNATURES, k=2)
        )
        return {
            "bug_id": bug_id,
            "fetched_at": march_datetime(5, hour),
            "bug_status": self.one(None, "NEW", "new", "RESOLVED"),
            "resolution": self.one(None, "", " FIXED ", "MOVED", "WONTFIX", "OTHER"),
            "cf_crash_signature": self.one(None, *["\r\n".join(signature_entries)] * 5),
        }

    def fetch_run(self, run_id: int) -> list[dict]:
        def render_listing(*links: str) -> str:
            return " ".join(f'<a href="{link}">' for link in links)

        nightly_files = [
            f"q-{name}.en-US.{platform}.txt"
            for name in ("1.0", "1-0")
            for platform in ("mac", "mac64", "beos")
        ]
        pages = {
            "quillon/nightly/main/": render_listing(*nightly_files, nightly_files[0])
        }
        for link in nightly_files:
            pages[f"quillon/nightly/main/{link}"] = self.one(
                None, "", "oops", "9" * 19, f" {run_id % 4} a/b\tc/\n d e"
            )
        version_names = ["11.0", "12.0", "12.0b02", "4.9", "13", "12.0rc1"]
        pages["quillon/candidates/"] = render_listing(
            *(f"{name}-candidates/" for name in version_names)
        )
        for name in version_names:
            folder = f"quillon/candidates/{name}-candidates/"
            pages[folder] = render_listing(
                *self.sample(["build9/", "build10/", "buildx/"], 2)
            )
            for build in ("build9/", "build10/"):
                pages[folder + build] = render_listing(
                    "win32_info.txt", "beos_info.txt"
                )
                pages[f"{folder}{build}win32_info.txt"] = self.one(
                    f"\nbuildID=2024030{run_id} x", "buildID=123", "buildID=1x"
                )
        fetched_at = self.one(
            march_datetime(24), march_datetime(25), march_datetime(31)
        )
        sampled_pages = (page for page in pages.items() if self.random() < 0.9)
        return [
            {
                "run_id": run_id,
                "fetched_at": fetched_at,
                "file_path": path,
                "body": body,
            }
            for path, body in sampled_pages
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    submissions = [generator.submission(receipt_id) for receipt_id in range(600)]
    bug_feed = [
        generator.bug(bug_id, hour)
        for bug_id in range(15)
        for hour in range(generator.randint(1, 3))
    ]
    past_campaign = {
        "campaign_id": 1,
        "product": "Quillon",
        "signature": SIGNATURES[0],
        "status": None,
    }
    contacts = [
        ("out@x.example", False, None),
        ("told@x.example", True, [past_campaign, past_campaign]),
        ("A@b.cd", None, [{}]),
    ]
    visit_combinations = product(
        ("t", "T", "t ", "", None),
        ("true", "True", " ", "", None),
        (march_datetime(6), march_datetime(5)),
    )
    visits = [
        {"visit_id": -index, "visited_at": visited_at, "token": token, "status": status}
        for index, (token, status, visited_at) in enumerate(visit_combinations)
    ]
    return {
        "reports": [generator.report(report_id) for report_id in range(1500)],
        "raw_crashes": submissions + submissions[:40],
        "stack_dumps": [
            {
                "uuid": crash_id(index, 11),
                "exit_code": generator.one(0, 0, 1, None),
                "stack_text": generator.stack_text(),
            }
            for index in range(30, 500)
        ],
        "processor_jobs": [generator.job(job_id) for job_id in range(300)],
        "raw_adu": [generator.usage() for _ in range(600)],
        "bug_feed": bug_feed + bug_feed[:5],
        "build_files": [
            page for run_id in range(10) for page in generator.fetch_run(run_id)
        ],
        "email_contacts": [
            {
                "contact_id": contact_id,
                "email": email,
                "subscribe_token": "t",
                "subscribe_status": status,
                "campaigns": campaigns,
            }
            for contact_id, (email, status, campaigns) in enumerate(contacts)
        ],
        "subscription_visits": visits + visits[:5],
        "product_versions": CATALOG,
        "top_sites": [
            {"site_domain": "a.example", "site_rank": None},
            {"site_domain": "example", "site_rank": 2},
        ],
        "lookups": LOOKUPS,
    }
