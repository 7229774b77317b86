"""Specs for every table that the jobs persist in a store.

Tables named after an input table include its columns, so a store can serve as the input folder of downstream jobs.
"""

from crashlens.sources.inputs import SCHEMAS
from crashlens.sources.stored_table import TableSpec

# A crash ID ends in its date. Bucketing on that suffix lets a batch read only the index entries for its own few days.
_CRASH_ID_INDEX_OPTIONS = {
    "key": ("uuid",),
    "sought_by": "uuid",
    "bucket": "pmod(xxhash64(right(uuid, 6)), 1024)",
}
# Only a few versions are active at any time.
_VERSION_BUCKET_EXPR = "pmod(product_version_id, 1024)"

# Ingestion

SUBMISSIONS = TableSpec(
    "submissions",
    """receipt_id bigint, crash_id string, is_new boolean, accept_percent int, decision string, submitted_at timestamp,
    meta_json string, dump binary, submitted_date date""",
    key=("receipt_id",),
    day="submitted_date",
)
MAIN_STORE = TableSpec(
    "raw_crashes",
    f"{SCHEMAS['raw_crashes']}, submitted_at timestamp, dump_bytes bigint, submitted_date date",
    day="submitted_date",
    **_CRASH_ID_INDEX_OPTIONS,
)
QUARANTINE = TableSpec(
    "quarantine", f"{SCHEMAS['raw_crashes']}, problem string", key=("receipt_id",)
)
STACK_DUMPS = TableSpec(
    "stack_dumps",
    f"{SCHEMAS['stack_dumps']}, id_date date",
    key=("uuid",),
    day="id_date",
    sought_by="uuid",
)
ARCHIVED_REPORTS = TableSpec(
    "archived_reports",
    """file_path string, uuid string, date_processed timestamp, product string, version string, build string,
    uptime bigint, success boolean, signature string, os_name string, reason string, dump string,
    addons array<struct<addon_id: string, addon_version: string>>, report_date date""",
    key=("file_path",),
    day="report_date",
)
QUARANTINED_FILES = TableSpec(
    "quarantined_files",
    f"{SCHEMAS['processed_files']}, status string",
    key=("file_path",),
)

# Reports and related tables

REPORTS = TableSpec(
    "reports",
    f"{SCHEMAS['reports']}, report_date date",
    day="report_date",
    codec="zstd",
    **_CRASH_ID_INDEX_OPTIONS,
)
# One row per report processed by this store, identifying the raw crash copy it was built from.
REPORT_FRAMES = TableSpec(
    "report_frames",
    "uuid string, frame_names array<string>, store string, receipt_id bigint, report_date date",
    day="report_date",
    **_CRASH_ID_INDEX_OPTIONS,
)
PROCESSED_RECEIPTS = TableSpec(
    "processed_receipts",
    "receipt_id bigint, received_date date",
    key=("receipt_id",),
    day="received_date",
)
# Every copy ever selected as the best for its crash, with its report ID if it produced a report.
CHOSEN_COPIES = TableSpec(
    "chosen_copies",
    "uuid string, store string, receipt_id bigint, report_id bigint, replaces_report boolean, id_date date",
    key=("uuid", "receipt_id"),
    day="id_date",
)
SEARCHABLE_REPORTS = TableSpec(
    "searchable_reports",
    """report_id bigint, uuid string, date_processed timestamp, product string, version string, signature string,
    report_date date""",
    day="report_date",
    **_CRASH_ID_INDEX_OPTIONS,
)
SEARCH_TERMS = TableSpec(
    "search_terms",
    """field_name string, term string, product string, version string, report_ids array<bigint>, latest_at timestamp,
    latest_uuid string, report_date date""",
    day="report_date",
    sought_by="term",
    codec="zstd",
    come_by_day=True,
)
PLUGINS = TableSpec(
    "plugins",
    "plugin_id bigint, plugin_filename string, plugin_name string",
    key=("plugin_filename", "plugin_name"),
)
ADDON_NOTES = TableSpec(
    "addon_notes",
    "uuid string, addon_index int, note string",
    key=("uuid", "addon_index"),
)
DUPLICATES = TableSpec(
    "duplicates",
    "uuid string, duplicate_of string, date_processed timestamp, report_date date",
    key=("uuid",),
    day="report_date",
)
CRASH_DETAILS = TableSpec(
    "crash_details",
    """report_id bigint, uuid string, date_processed timestamp, client_crash_date timestamp, product string,
    version string, build string, release_channel string, success boolean, processor_notes string, truncated boolean,
    uptime bigint, install_age bigint, last_crash bigint, signature string, reason string, address string,
    os_name string, os_version string, cpu_name string, cpu_info string, flash_version string, user_comments string,
    app_notes string, process_type string, plugin_filename string, plugin_name string, plugin_version string,
    hangid string, is_hang boolean, paired_uuid string, hang_note string, crashing_thread int,
    modules array<struct<
        module_file: string, module_version: string, debug_file: string, debug_id: string, base_address: string,
        max_address: string, is_main: boolean>>,
    threads array<struct<thread_num: int, frames: array<struct<
        thread_num: int, frame_num: int, module_file: string, function_name: string, source_path: string,
        source_line: string, instruction: string, source_link: string>>>>,
    addons array<struct<
        addon_id: string, addon_version: string, name: string, link: string, latest_version: string,
        is_outdated: boolean>>,
    bugs array<struct<bug_id: bigint, bug_status: string, resolution: string, short_desc: string, is_open: boolean>>,
    report_date date""",
    key=("report_id",),
    day="report_date",
    sought_by="uuid",
    bucket="pmod(shiftright(report_id, 22), 1024)",
)

# Catalog and dimensions

CATALOG = TableSpec(
    "product_versions", SCHEMAS["product_versions"], key=("product_version_id",)
)
REJECTED_CHANGES = TableSpec(
    "rejected_changes",
    "origin string, product_name string, version_string string, reason string",
    key=("origin", "product_name", "version_string"),
)
NIGHTLY_BUILDS = TableSpec(
    "nightly_builds",
    """product string, version string, platform string, build_id bigint, platform_changeset string,
    app_changeset_1 string, app_changeset_2 string, file_name string, first_fetched timestamp""",
    key=("product", "version", "platform", "build_id"),
)
RELEASE_BUILDS = TableSpec(
    "release_builds",
    "folder string, version string, build_type string, beta_number int, platform string, build_id bigint",
    key=("folder", "version", "beta_number", "platform", "build_id"),
)
OS_DIMENSION = TableSpec(
    "os_dimension", "os_name string, os_version string", key=("os_name", "os_version")
)
OS_VERSIONS = TableSpec(
    "os_versions",
    "os_family string, major_version int, minor_version int",
    key=("os_family", "major_version", "minor_version"),
)
URL_DIMENSION = TableSpec(
    "url_dimension", "url string, url_domain string", key=("url",)
)

# Facts

SIGNATURE_COUNTS = TableSpec(
    "daily_signature_counts",
    """report_date date, product_version_id bigint, signature string, process_type string, channel string,
    report_count bigint, win_count bigint, mac_count bigint, linux_count bigint, hang_count bigint""",
    key=("report_date", "product_version_id", "signature", "process_type", "channel"),
    day="report_date",
)
CRASH_COUNTS = TableSpec(
    "daily_crash_counts",
    "report_date date, product_version_id bigint, os_short string, crash_code string, crash_count bigint",
    key=("report_date", "product_version_id", "os_short", "crash_code"),
    day="report_date",
)
ACTIVE_USERS = TableSpec(
    "daily_active_users",
    "adu_date date, product_version_id bigint, os_family string, user_count bigint",
    key=("adu_date", "product_version_id", "os_family"),
    day="adu_date",
)
DAILY_FACTS = (SIGNATURE_COUNTS, CRASH_COUNTS, ACTIVE_USERS)

RAW_USAGE = TableSpec("raw_adu", SCHEMAS["raw_adu"], day="adu_date")
SIGNATURE_RANKINGS = TableSpec(
    "signature_rankings",
    """report_date date, ranking_level string, product_version_id bigint, signature string, process_type string,
    channel string, report_count bigint, daily_rank int, total_reports bigint""",
    day="report_date",
)
SIGNATURE_WINDOWS = TableSpec(
    "signature_windows",
    """window_end timestamp, product_version_id bigint, signature string, os_name string, os_version string,
    crash_count bigint, uptime_sum bigint, hang_count bigint, plugin_count bigint, report_date date""",
    key=("window_end", "product_version_id", "signature", "os_name", "os_version"),
    day="report_date",
)
# Stored windows that may be missing a report.
DIRTY_WINDOWS = TableSpec("dirty_windows", "window_end timestamp", key=("window_end",))
# The portion of the daily signature counts that comes from reports processed by this store.
FRESH_SIGNATURE_COUNTS = TableSpec(
    "fresh_signature_counts", SIGNATURE_COUNTS.columns, day="report_date"
)
TOP_CRASHER_LISTS = TableSpec(
    "top_crasher_lists",
    """product_version_id bigint, signature string, period_end date, crash_count bigint, current_rank int,
    previous_rank int, trend string, fresh_count bigint""",
)
SPIKE_ALERTS = TableSpec(
    "spike_alerts",
    """product_name string, signature string, report_date date, crash_count bigint, expected_count double,
    spike_start date""",
    key=("product_name", "signature", "spike_start"),
    day="spike_start",
)
_URL_FACT_COLUMNS = """report_date date, product_version_id bigint, os_name string, os_version string, url string,
    url_domain string, signature string, crash_count bigint"""
URL_COUNTS = TableSpec("url_counts", _URL_FACT_COLUMNS, day="report_date")
URL_SIGNATURE_COUNTS = TableSpec(
    "url_signature_counts", _URL_FACT_COLUMNS, day="report_date"
)
CORRELATION_COUNTS = TableSpec(
    "correlation_counts",
    """report_date date, product string, version string, os_name string, crash_group string, kind string, item string,
    item_version string, crash_count bigint""",
    key=(
        "report_date",
        "product",
        "version",
        "os_name",
        "crash_group",
        "kind",
        "item",
        "item_version",
    ),
    day="report_date",
)
_TESTED_GROUP_COLUMNS = "report_date date, os_name string, crash_group string, group_total bigint, os_total bigint"
_ITEM_SHARE_COLUMNS = (
    f"{_TESTED_GROUP_COLUMNS}, item string, group_with bigint, os_with bigint"
)
TESTED_GROUPS = TableSpec("tested_groups", _TESTED_GROUP_COLUMNS, day="report_date")
GROUP_CPUS = TableSpec("group_cpus", _ITEM_SHARE_COLUMNS, day="report_date")
FLAGGED_MODULES = TableSpec(
    "flagged_modules",
    f"{_ITEM_SHARE_COLUMNS}, kind string, item_version string",
    day="report_date",
)
FLAGGED_ADDONS = TableSpec("flagged_addons", FLAGGED_MODULES.columns, day="report_date")
PROCESSING_HEALTH = TableSpec(
    "processing_health",
    """tick timestamp, last_completed timestamp, oldest_waiting timestamp, waiting_jobs bigint, processor_count bigint,
    avg_process_sec double, avg_wait_sec double, grade string""",
    key=("tick",),
)

# Signatures and bugs

# These tables are partitioned by the week (Monday) of the first report, so new reports don't rewrite older partitions.
BUILD_SIGHTINGS = TableSpec(
    "signature_builds",
    "signature string, product_version_id bigint, os_name string, build string, first_report timestamp, week date",
    key=("signature", "product_version_id", "os_name", "build"),
    day="week",
    bucket=_VERSION_BUCKET_EXPR,
)
FIRST_BUILDS = TableSpec(
    "signature_first_builds",
    """signature string, product_version_id bigint, os_name string, first_report timestamp, first_build bigint,
    build_count bigint, week date""",
    key=("signature", "product_version_id", "os_name"),
    day="week",
    bucket=_VERSION_BUCKET_EXPR,
)
VERSION_SIGHTINGS = TableSpec(
    "signature_versions",
    "signature string, product_version_id bigint, first_report timestamp, first_build bigint, week date",
    key=("signature", "product_version_id"),
    day="week",
    bucket=_VERSION_BUCKET_EXPR,
)
SIGNATURE_CATALOG = TableSpec(
    "signature_catalog",
    """signature string, product_name string, first_report timestamp, version_count int, version_list array<string>,
    overall_first_report timestamp, first_build bigint, bug_count int, bug_ids array<bigint>""",
)
BUGS = TableSpec(
    "bugs",
    "bug_id bigint, bug_status string, resolution string, short_desc string",
    key=("bug_id",),
)
BUG_LINKS = TableSpec(
    "bug_links", "bug_id bigint, signature string", key=("bug_id", "signature")
)

# Email campaigns

CONTACTS = TableSpec("email_contacts", SCHEMAS["email_contacts"], key=("contact_id",))
SUBSCRIPTION_CHANGES = TableSpec(
    "subscription_changes", SCHEMAS["subscription_visits"], key=("visit_id",)
)
REJECTED_VISITS = TableSpec(
    "rejected_visits",
    f"{SCHEMAS['subscription_visits']}, reason string",
    key=("visit_id",),
)
CAMPAIGNS = TableSpec(
    "campaigns",
    """campaign_id bigint, product string, versions array<string>, signature string, first_day date, last_day date,
    subject string, template string""",
    key=("campaign_id",),
)
# A link's status is its recorded `outcome`, falling back to the `status_before` it was created with.
CAMPAIGN_LINKS = TableSpec(
    "campaign_links",
    "campaign_id bigint, contact_id bigint, email string, status string, status_before string, outcome string",
    key=("campaign_id", "email"),
)
CAMPAIGN_COUNTS = TableSpec(
    "campaign_counts", "campaign_id bigint, email_count bigint", key=("campaign_id",)
)
REJECTED_OUTCOMES = TableSpec(
    "rejected_outcomes",
    "campaign_id bigint, contact_id bigint, status string, reason string",
    key=("campaign_id", "contact_id", "status"),
)
OUTBOX = TableSpec(
    "outbox",
    "campaign_id bigint, email string, subject string, message string",
    key=("campaign_id", "email"),
)

# Job metadata

STEP_LOG = TableSpec(
    "step_log",
    "started_at timestamp, step string, status string, detail string",
    key=("started_at", "step"),
)
INPUT_GAPS = TableSpec(
    "input_gaps", "gap_date date, missing_input string", day="gap_date"
)

# Tables written only by streaming jobs

LIVE_CRASHES = TableSpec(
    "live_crashes",
    f"{SCHEMAS['reports']}, frame_names array<string>, store string, receipt_id bigint, outcome string, id_date date",
    key=("uuid", "receipt_id"),
    day="id_date",
)
# Copies that superseded another copy. The superseded row may still be present in `live_crashes`.
WINNING_COPIES = TableSpec(
    "winning_copies", "uuid string, store string, receipt_id bigint, id_date date"
)
HANG_HALVES = TableSpec(
    "hang_halves",
    "uuid string, hangid string, signature string, is_plugin boolean, date_processed timestamp, report_date date",
    key=("uuid",),
    day="report_date",
    sought_by="hangid",
)
LATE_HALVES = TableSpec(
    "late_halves", HANG_HALVES.columns, key=("uuid",), day="report_date"
)
HANG_PAIRS = TableSpec(
    "hang_pairs",
    """browser_uuid string, plugin_uuid string, hangid string, browser_signature string, plugin_signature string,
    gap_seconds double, report_date date""",
    key=("browser_uuid", "plugin_uuid"),
    day="report_date",
)
MINUTE_COUNTERS = TableSpec(
    "minute_counters",
    """minute_start timestamp, submitted bigint, hang_pair_count bigint, out_of_process bigint, unprocessed bigint,
    submitted_date date, batch_id bigint""",
    key=("minute_start", "submitted_date"),
    day="submitted_date",
)
LIVE_CORRELATION_COUNTS = TableSpec(
    "live_correlation_counts",
    f"{CORRELATION_COUNTS.columns}, batch_id bigint",
    key=CORRELATION_COUNTS.key,
    day="report_date",
)

# Tables with a key index

INDEXED_TABLES = (
    MAIN_STORE,
    REPORTS,
    REPORT_FRAMES,
    SEARCHABLE_REPORTS,
    CRASH_DETAILS,
    BUILD_SIGHTINGS,
    FIRST_BUILDS,
    VERSION_SIGHTINGS,
)
