"""Parse typed report columns, add-ons and plugins from the form fields of stored crashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import null_to_empty, parse_unsigned_int
from crashlens.functions.times import parse_hour_prefix
from crashlens.operators.submissions import form_field

# Maps each report column to its source form field and maximum length.
_TEXT_COLUMNS = {
    "product": ("ProductName", 30),
    "version": ("Version", 16),
    "build": ("BuildID", 16),
    "url": ("URL", 255),
    "email": ("Email", 100),
    "user_comments": ("Comments", 500),
    "app_notes": ("Notes", 1000),
    "distributor": ("Distributor", 20),
    "distributor_version": ("Distributor_version", 20),
    "process_type": ("ProcessType", 10),
}
_PLUGIN_COLUMNS = {
    "plugin_filename": "PluginFilename",
    "plugin_name": "PluginName",
    "plugin_version": "PluginVersion",
}
_MAX_ADDON_ID_LENGTH = 100
_SECONDS_DIGITS = 10


def parse_seconds_field(name: str) -> Column:
    return parse_unsigned_int(form_field(name), _SECONDS_DIGITS)


def parse_crash_time_seconds() -> Column:
    return parse_unsigned_int(form_field("CrashTime").substr(1, _SECONDS_DIGITS))


def rejection_reason() -> Column:
    """Return the reason a crash fails validation, or null if it is valid."""
    product, version = (
        null_to_empty(form_field(name)) for name in ("ProductName", "Version")
    )
    return F.when(product == "", "no product").when(version == "", "no version")


def report_columns() -> dict[str, Column]:
    """Return the report columns derived from form fields.

    A missing time falls back to the next available one in the order: install, startup, crash, submission.
    """
    truncated_timestamp = F.regexp_replace(form_field("timestamp"), r"\.[0-9]*\z", "")
    crash_time = F.coalesce(
        parse_crash_time_seconds(),
        parse_unsigned_int(truncated_timestamp, _SECONDS_DIGITS),
        F.unix_seconds("submitted_at"),
    )
    startup_time = F.coalesce(parse_seconds_field("StartupTime"), crash_time)
    install_time = F.coalesce(parse_seconds_field("InstallTime"), startup_time)
    build_id = form_field("BuildID")
    return {
        "date_processed": F.col("submitted_at"),
        **{
            column: form_field(name).substr(1, max_length)
            for column, (name, max_length) in _TEXT_COLUMNS.items()
        },
        "hangid": form_field("HangID"),
        "release_channel": F.coalesce(form_field("ReleaseChannel"), F.lit("unknown")),
        "client_crash_date": F.timestamp_seconds(crash_time),
        "uptime": F.greatest(crash_time - startup_time, F.lit(0)),
        "install_age": crash_time - install_time,
        "last_crash": parse_seconds_field("SecondsSinceLastCrash"),
        "build_date": F.when(build_id >= "1900", parse_hour_prefix(build_id)),
        "addons_checked": F.lower(form_field("EMCheckCompatibility")) == "true",
    }


def normalize_reports(crashes: DataFrame) -> DataFrame:
    """Return one row of report columns for each stored crash that has a product and version."""
    columns = (value.alias(name) for name, value in report_columns().items())
    return crashes.where(rejection_reason().isNull()).select("uuid", *columns)


def parse_addon_entries() -> Column:
    """Parse the add-on list's `id:version` entries into an array of structs. Entries without a colon become null."""

    def to_addon_struct(parts: Column) -> Column:
        entry = F.struct(
            parts[0].substr(1, _MAX_ADDON_ID_LENGTH).alias("addon_id"),
            F.get(parts, 1).alias("addon_version"),
        )
        return F.when(F.size(parts) > 1, entry)

    raw_addons = form_field("Add-ons")
    entries = F.transform(
        F.transform(F.split(raw_addons, ","), lambda entry: F.split(entry, ":")),
        to_addon_struct,
    )
    return F.when(raw_addons != "", entries).otherwise(F.array())


def extract_addons(crashes: DataFrame) -> DataFrame:
    """Return one row per add-on list entry. `addon_id` and `addon_version` are null for malformed entries."""
    entries = crashes.select(
        "uuid", F.posexplode(parse_addon_entries()).alias("addon_index", "addon")
    )
    return entries.select("uuid", "addon_index", "addon.*")


def plugin_columns() -> dict[str, Column]:
    """Return the crashed plugin's filename, name and version columns, which are null for non-plugin processes."""
    is_plugin = form_field("ProcessType") == "plugin"
    return {
        column: F.when(is_plugin, null_to_empty(form_field(name)))
        for column, name in _PLUGIN_COLUMNS.items()
    }


def extract_plugins(crashes: DataFrame) -> DataFrame:
    """Return the plugin details for each crash in a plugin process."""
    return (
        crashes.withColumns(plugin_columns())
        .select("uuid", *_PLUGIN_COLUMNS)
        .where("plugin_name IS NOT NULL")
    )
