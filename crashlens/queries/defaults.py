"""Default arguments for the entry points, based on the products and reporting period of the original deployment."""

from datetime import UTC, date, datetime

from crashlens.operators.campaigns import Campaign
from crashlens.operators.sampling import SamplingPolicy, SamplingRule
from crashlens.operators.search import Criteria, TermFilter, PluginSearch, TextSearch

FIRST_DAY = date(2024, 3, 4)
LAST_DAY = date(2024, 3, 31)
START = datetime(2024, 3, 4, tzinfo=UTC)
AS_OF = datetime(2024, 4, 1, tzinfo=UTC)

MAIN_PRODUCT = "Quillon"
MAIN_SIGNATURE = "loom::PaneTree::Relayout()"
BETA_PICKS = {MAIN_PRODUCT: 2}
REPORT_URL = "http://crashes.example/report/index/"

SAMPLING = SamplingPolicy(
    rules=(
        SamplingRule(100, "Comments", pattern="(?s)."),
        SamplingRule(100, "ReleaseChannel", one_of=("nightly", "aurora", "beta")),
        SamplingRule(10, "ProductName", one_of=(MAIN_PRODUCT,)),
        SamplingRule(100, "ProductName", one_of=("Pipwren",)),
        SamplingRule(100, "Version", pattern=r"\.[^.A-Za-z]*[A-Za-z]"),
        SamplingRule(100, "ProductName", pattern="^[TSC]"),
    )
)

SAVED_SEARCHES = {
    "recent": Criteria(
        products=(MAIN_PRODUCT, "Pipwren"),
        os_names=("Windows NT", "Linux"),
        kind="crash",
        process="browser",
        signature=TermFilter("starts_with", ("loom::",)),
    ),
    "versions": Criteria(
        START,
        versions=("Quillon:10.0.1", "Quillon:11.0b2", "Quillon:11.0b3"),
        signature=TermFilter("contains", ("_",)),
    ),
    "plugin_hangs": Criteria(
        START, branches=("1.8", "1.9"), kind="hang", process="plugin"
    ),
    "exact": Criteria(
        START,
        builds=("20240214133706",),
        reasons=("FAULT_BAD_WRITE",),
        signature=TermFilter("exact", (MAIN_SIGNATURE,)),
    ),
    "null_signature": Criteria(START, signature=TermFilter("is_null")),
    "empty_signature": Criteria(START, signature=TermFilter("exact", ("",))),
}
SIGNATURE_SEARCH = Criteria(products=(MAIN_PRODUCT,))
TEXT_SEARCHES = {
    "signature_terms": TextSearch(("MEMSET", "relayout")),
    "any_field_terms": TextSearch(
        ("d2dlite", "vm_interpret", "free"), ("signature", "dump")
    ),
    "phrase": TextSearch(("unsigned", "int"), ("signature", "dump"), "contains"),
    "starts_with": TextSearch(("hang | await",), mode="starts_with"),
}
INDEXED_TERMS = ("d2dlite", "vm_interpret", "free", "MEMSET")
PLUGIN_SEARCHES = {
    "name": PluginSearch("plugin_name", TermFilter("contains", ("Player",))),
    "file": PluginSearch("plugin_filename", TermFilter("starts_with", ("np", "lib"))),
}

CAMPAIGN = Campaign(
    product=MAIN_PRODUCT,
    versions=("10.0", "10.0.1", "11.0"),
    signature=MAIN_SIGNATURE,
    first_day=FIRST_DAY,
    last_day=LAST_DAY,
    template="*|EMAIL_ADDRESS|* crashed *|CRASH_DATE|*: *|CRASH_URL|* Stop: *|UNSUBSCRIBE_URL|*",
    crash_url="http://crashes.example/r/",
    unsubscribe_url="http://crashes.example/u/",
    subject="About your recent crash",
)
