"""Extract headers, modules, frames and signatures from stack text.

These functions accept any DataFrame with a stack text column, such as stack walker output (`stack_text`) or stored
reports (`dump`), and preserve its other columns. Only the aggregations at the end of the module require a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import stack_text
from crashlens.functions.arrays import lookup_value
from crashlens.functions.signatures import (
    NO_FLASH,
    MAX_SIGNATURE_FRAMES,
    SignatureRules,
    extract_flash_modules,
    frame_names,
    build_signature,
)
from crashlens.functions.source_links import (
    template_to_format_string,
    source_file,
    source_link,
    source_server,
)
from crashlens.functions.stack_text import FRAME_FIELDS, header_field, extract_header
from crashlens.functions.text import empty_to_null, null_to_empty
from crashlens.operators.reports import with_report_date
from crashlens.plans.joins import broadcast_if_small, fits_broadcast, join_lookup
from crashlens.plans.projection import with_once


def with_headers(rows: DataFrame, text: str = "stack_text") -> DataFrame:
    """Add OS, CPU, crash reason, `crashing_thread` and `short_lines`, using the last header line of each type."""
    header = F.col("_header")
    lines = {
        f"_{kind}": stack_text.last_header_fields(header, kind)
        for kind in ("OS", "CPU", "Crash")
    }

    def get_field(line: str, index: int, max_length: int = 100) -> Column:
        return header_field(line, index).substr(1, max_length)

    columns = {
        "os_name": get_field("_OS", 0),
        "os_version": get_field("_OS", 1),
        "cpu_name": get_field("_CPU", 0),
        "cpu_info": empty_to_null(
            F.concat_ws(" | ", get_field("_CPU", 1), get_field("_CPU", 2))
        ),
        "cpu_cores": get_field("_CPU", 2),
        "reason": get_field("_Crash", 0, 255),
        "address": get_field("_Crash", 1, 20),
        "crashing_thread": stack_text.crashing_thread(F.col("_Crash")),
        "short_lines": stack_text.count_short_lines(header),
    }
    return (
        rows.withColumn("_header", extract_header(text))
        .withColumns(lines)
        .withColumns(columns)
        .drop("_header", *lines)
    )


def extract_modules(rows: DataFrame, text: str = "stack_text") -> DataFrame:
    """Return one row per loaded module, with `module_index`, the module's fields and `is_main`."""
    module_lines = stack_text.filter_header_lines(extract_header(text), "Module")
    return (
        rows.select("*", F.posexplode(module_lines).alias("module_index", "_line"))
        .withColumn("_fields", stack_text.split_fields("_line"))
        .withColumns(stack_text.module_columns("_fields"))
        .drop(text, "_line", "_fields")
    )


def get_link_formats(lookups: DataFrame) -> DataFrame:
    """Return the source link format string for each `source_server`."""
    return lookups.where("kind = 'source_link'").select(
        "entry", template_to_format_string(F.col("url"))
    )


def extract_frames(
    rows: DataFrame, lookups: DataFrame, text: str = "stack_text"
) -> DataFrame:
    """Return one row per frame across all threads, with the function's `short_name`, `source_file` and `source_link`."""
    parts = F.col("_parts")
    formats = broadcast_if_small(get_link_formats(lookups).toDF("_server", "_format"))
    return (
        rows.select(
            "*",
            F.posexplode(stack_text.frame_lines(text)).alias("frame_index", "_line"),
        )
        .withColumn("_fields", stack_text.split_fields("_line"))
        .withColumns(stack_text.frame_columns("_fields"))
        .withColumn("_parts", F.split("source_path", ":"))
        .join(formats, source_server(parts) == F.col("_server"), "left")
        .withColumns(
            {
                "short_name": F.regexp_replace(
                    "function_name", r"(?s)\A([^(]*+)\(.*\)", "$1"
                ),
                "source_file": source_file(F.col("source_path"), parts),
                "source_link": source_link(
                    F.col("_format"), parts, F.col("source_line")
                ),
            }
        )
        .drop(text, "_line", "_fields", "_parts", "_server", "_format")
    )


def with_crashing_thread_range(rows: DataFrame, text: str = "stack_text") -> DataFrame:
    """Add the header columns, `frame_lines`, and the crashing thread's range within it (`run_start`, `run_length`)."""
    return (
        with_headers(rows, text)
        .withColumn("frame_lines", stack_text.frame_lines(text))
        .withColumn(
            "_run",
            stack_text.first_thread_span(
                F.col("frame_lines"), F.col("crashing_thread")
            ),
        )
        .withColumns(
            {
                "run_start": F.coalesce("_run.start", F.lit(1)),
                "run_length": F.zeroifnull("_run.length"),
            }
        )
        .drop("_run")
    )


def with_frame_names(runs: DataFrame, rules: SignatureRules) -> DataFrame:
    """Add `frame_names` for the crashing thread's top frames to the output of `with_crashing_thread_range`."""
    top_frames = F.slice(
        "frame_lines", "run_start", F.least("run_length", F.lit(MAX_SIGNATURE_FRAMES))
    )
    return runs.withColumn(
        "frame_names", frame_names(top_frames, F.col("os_name"), rules)
    )


def crashing_frames(
    rows: DataFrame, rules: SignatureRules, text: str = "stack_text"
) -> DataFrame:
    """Return one row per named frame at the top of each crashing thread, with a zero-based `frame_depth`."""
    stacks = with_once(
        with_frame_names(with_crashing_thread_range(rows, text), rules),
        names=F.col("frame_names"),
    )
    return stacks.select(
        *rows.drop(text).columns,
        F.posexplode("names").alias("frame_depth", "frame_name"),
    )


def _topmost_file() -> Column:
    """Return the first source path in any thread, searching through the first frame after the crashing thread."""
    candidate_frames = F.expr(
        "if(run_length = 0, frame_lines, slice(frame_lines, 1, run_start + run_length))"
    )
    return stack_text.first_source_path(candidate_frames)


def _signature(hangid: Column, rules: SignatureRules) -> Column:
    return build_signature(F.col("frame_names"), null_to_empty(hangid) != "", rules)


def with_signature(runs: DataFrame, hangid: Column, rules: SignatureRules) -> DataFrame:
    """Add `frame_names`, `signature` and `topmost_filenames` to the output of `with_crashing_thread_range`."""
    columns = {
        "signature": _signature(hangid, rules),
        "topmost_filenames": _topmost_file(),
    }
    return with_frame_names(runs, rules).withColumns(columns)


def assign_signatures(
    stack_dumps: DataFrame, hangs: DataFrame, rules: SignatureRules
) -> DataFrame:
    """Compute the signature of each stack dump, given the (`uuid`, `hangid`) pairs in `hangs`.

    The stack text is reduced to frame names before the join.
    """
    stacks = with_frame_names(
        with_crashing_thread_range(stack_dumps), rules
    ).withColumn("topmost_filenames", _topmost_file())
    signature = _signature(F.col("hangid"), rules).alias("signature")
    return stacks.join(hangs, "uuid", "left").select(
        "uuid", signature, "topmost_filenames"
    )


def with_short_text(
    runs: DataFrame, text: str = "stack_text", threshold: int = 100, tail: int = 10
) -> DataFrame:
    """Add `truncated`, `kept_frames` and `short_text`.

    In `short_text`, the crashing thread is truncated to frames 0 through `threshold` plus its last `tail` frames.
    """
    start = F.col("run_start")
    length = F.col("run_length")
    max_frames = threshold + 1 + tail
    truncated_text = stack_text.remove_frames(
        F.col(text), start + threshold + 1, start + length - tail - 1
    )
    return runs.withColumns(
        {
            "truncated": length > threshold,
            "kept_frames": F.least(length, F.lit(max_frames)),
            "short_text": F.when(length > max_frames, truncated_text).otherwise(
                F.col(text)
            ),
        }
    )


def with_flash_version(
    rows: DataFrame, rules: SignatureRules, text: str = "stack_text"
) -> DataFrame:
    """Add `flash_version` from the first Flash module that declares a version or matches a known build.

    If the known builds are small enough to broadcast, they are collected and looked up inline, which avoids scanning
    the stack text twice.
    """
    modules = extract_flash_modules(extract_header(text))
    builds = rules.flash_builds
    if builds is None or fits_broadcast(builds):
        version_map = dict(builds.collect()) if builds else {}
        versions = F.transform(
            modules,
            lambda module: F.coalesce(
                module["stated"], lookup_value(version_map, module["debug_id"])
            ),
        )
        enriched = rows.withColumn("flash_version", F.get(F.array_compact(versions), 0))
    else:
        rows = rows.drop("flash_version").withColumn("_flash", modules)
        version_lookup = (
            rows.select("_flash")
            .distinct()
            .select("*", F.posexplode("_flash").alias("place", "module"))
            .join(builds, F.col("module.debug_id") == F.col("debug_id"), "left")
            .withColumn("version", F.coalesce("module.stated", "version"))
            .where("version IS NOT NULL")
            .groupBy("_flash")
            .agg(F.min_by("version", "place").alias("flash_version"))
        )
        enriched = join_lookup(rows, version_lookup, ["_flash"], "uuid", "left").drop(
            "_flash"
        )
    return enriched.withColumn(
        "flash_version", F.coalesce("flash_version", F.lit(NO_FLASH))
    )


def find_changed_signatures(reports: DataFrame, rules: SignatureRules) -> DataFrame:
    """Return `old_signature` and `new_signature` for reports whose stored stack now yields a different signature."""
    columns = ["uuid", "report_date", "date_processed", "old_signature"]
    stored = with_report_date(reports.where("dump IS NOT NULL")).withColumnRenamed(
        "signature", "old_signature"
    )
    recomputed = with_signature(
        with_crashing_thread_range(stored, "dump"), F.col("hangid"), rules
    )
    comparison = with_once(recomputed, new_signature=F.col("signature"))
    return comparison.where("NOT new_signature <=> old_signature").select(
        *columns, "new_signature"
    )


def count_module_occurrences(reports: DataFrame) -> DataFrame:
    """Count module lines by module file and debug identifiers, per day, product and OS."""
    modules = extract_modules(
        with_report_date(reports.where("os_name IS NOT NULL")), "dump"
    )
    return modules.groupBy(
        "report_date", "product", "os_name", "module_file", "debug_file", "debug_id"
    ).agg(F.count("*").alias("lines"))


def module_adoption(reports: DataFrame, prefix: str) -> DataFrame:
    """Count reports by the first loaded module whose file name starts with `prefix`."""
    matching_files = F.filter(
        stack_text.module_files(extract_header("dump")),
        lambda file: file.startswith(prefix),
    )
    first_match = F.when(F.col("dump").contains(prefix), F.get(matching_files, 0))
    module_file = F.coalesce(first_match, F.lit("no_module")).alias("module_file")
    return reports.groupBy("product", "version", "os_name", module_file).agg(
        F.count("*").alias("crash_count")
    )


def frame_frequencies(reports: DataFrame, field: str = "function_name") -> DataFrame:
    """Count frames across all threads by the value of `field`, per product and OS."""
    if field not in FRAME_FIELDS:
        raise ValueError(f"unknown frame field {field!r}; choose from {FRAME_FIELDS}")
    field_values = F.transform(
        stack_text.frame_lines("dump"),
        lambda line: stack_text.frame_field(stack_text.split_fields(line), field),
    )
    exploded = reports.select(
        "product", "os_name", F.explode(field_values).alias(field)
    )
    return (
        exploded.where(F.col(field) != "")
        .groupBy(*exploded.columns)
        .agg(F.count("*").alias("occurrences"))
    )
