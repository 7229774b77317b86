"""Find module builds with missing symbols, based on stack frames that have no function name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import stack_text
from crashlens.functions.arrays import bind_once, first_position
from crashlens.functions.text import empty_to_null

MODULE_BUILD_KEY = ("module_file", "debug_file", "debug_id")


def _group_frames_by_module(reports_df: DataFrame) -> DataFrame:
    """Return one row per report and module in its stacks. Frames are matched within the row to avoid a shuffle."""

    def parse_frame(fields: Column) -> Column:
        columns = stack_text.frame_columns(fields)
        is_top = (columns["thread_num"] == F.col("crashing_thread")) & (
            columns["frame_num"] == 0
        )
        return F.struct(
            columns["module_file"].alias("file"),
            F.isnull(columns["function_name"]).alias("unnamed"),
            is_top.alias("top"),
        )

    def summarize_module(module_file: Column) -> Column:
        def count_occurrences(files_col: str) -> Column:
            return F.size(files_col) - F.size(F.array_remove(files_col, module_file))

        def get_first_match(values_col: str) -> Column:
            return empty_to_null(
                F.get(values_col, first_position(F.col("files"), module_file) - 1)
            )

        return F.struct(
            module_file.alias("module_file"),
            get_first_match("debug_files").alias("debug_file"),
            get_first_match("debug_ids").alias("debug_id"),
            count_occurrences("of_frames").alias("frames"),
            count_occurrences("of_unnamed").alias("unnamed"),
            F.array_contains("of_unnamed_top", module_file).alias("on_top"),
        )

    def extract_module_files(frames: Column) -> Column:
        unnamed_frames = F.filter(frames, lambda frame: frame["unnamed"])
        return F.struct(
            frames["file"].alias("of_frames"),
            unnamed_frames["file"].alias("of_unnamed"),
            F.filter(unnamed_frames, lambda frame: frame["top"])["file"].alias(
                "of_unnamed_top"
            ),
        )

    header = F.col("header")
    frames = F.transform(
        F.transform(stack_text.frame_lines("dump"), stack_text.split_fields),
        parse_frame,
    )
    return (
        reports_df.withColumn("header", stack_text.extract_header("dump"))
        .withColumn(
            "crashing_thread",
            stack_text.crashing_thread(stack_text.last_header_fields(header, "Crash")),
        )
        .select(
            "signature",
            "date_processed",
            stack_text.module_files(header).alias("files"),
            stack_text.module_values(header, "debug_file").alias("debug_files"),
            stack_text.module_values(header, "debug_id").alias("debug_ids"),
            F.inline(F.array(bind_once(frames, extract_module_files))),
        )
        .select(
            "signature",
            "date_processed",
            F.inline(
                F.transform(F.array_intersect("files", "of_frames"), summarize_module)
            ),
        )
    )


def missing_symbols(reports_df: DataFrame) -> DataFrame:
    """Return each module build that has unnamed frames, with counts of affected frames, crashes and signatures.

    A frame is attributed to the first module in its report with the same file name. `top_frame_count` counts crashes
    whose crashing frame is unnamed. `can_fetch` is true if both identifiers needed to query a symbol server are present.
    """
    is_affected = F.col("unnamed") > 0
    per_signature_df = (
        _group_frames_by_module(reports_df)
        .groupBy(*MODULE_BUILD_KEY, "signature")
        .agg(
            F.sum("frames").alias("frame_count"),
            F.sum("unnamed").alias("unnamed_frames"),
            F.count_if(is_affected).alias("crash_count"),
            F.min(F.when(is_affected, F.col("date_processed"))).alias("first_seen"),
            F.count_if("on_top").alias("top_frame_count"),
        )
    )
    return (
        per_signature_df.groupBy(*MODULE_BUILD_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("frame_count", "unnamed_frames", "crash_count")
            ),
            F.expr(
                "count_if(crash_count > 0 AND signature IS NOT NULL) AS signature_count"
            ),
            F.min("first_seen").alias("first_seen"),
            F.sum("top_frame_count").alias("top_frame_count"),
        )
        .where("unnamed_frames > 0")
        .withColumn("can_fetch", F.isnotnull("debug_file") & F.isnotnull("debug_id"))
    )
