"""Parsing of stack walker output: header lines, a blank line, then the frames of all threads.

    OS|name|version
    CPU|name|info|cores
    Crash|reason|address|crashing thread
    Module|file|version|debug file|debug id|base address|max address|main

    thread|frame|module|function|source|line|instruction

Splitting the text into lines is cheap, but splitting every line into fields is expensive. Both sections are therefore
kept as arrays of lines, patterns only inspect the start of a line, and fields are parsed only for lines a job needs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions.arrays import bind_once, first_position
from crashlens.functions.text import (
    ASCII_WHITE_SPACE,
    empty_to_null,
    null_to_empty,
    strip,
    parse_unsigned_int,
)

MODULE_FIELDS = (
    "module_file",
    "module_version",
    "debug_file",
    "debug_id",
    "base_address",
    "max_address",
)
FRAME_FIELDS = (
    "thread_num",
    "frame_num",
    "module_file",
    "function_name",
    "source_path",
    "source_line",
    "instruction",
)

_TRIMMED_FIELD_PATTERN = r"\s*+([^|]*[^|\s])"
_MODULE_FILE_PATTERN = rf"\A\s*Module\s*\|{_TRIMMED_FIELD_PATTERN}\s*\|"


def _split_lines(text: Column | str) -> Column:
    return F.split(null_to_empty(text), "\n")


def _header_length(lines: Column) -> Column:
    # All whitespace sorts before '!', so the comparison short-circuits the regex for most lines.
    is_blank = F.transform(lines, lambda line: (line < "!") & ~line.rlike(r"\S"))
    return F.array_position(F.array_append(is_blank, True), True).cast("int") - 1


def extract_header(text: Column | str) -> Column:
    """Return the lines before the first blank line."""
    return bind_once(
        _split_lines(text), lambda lines: F.slice(lines, 1, _header_length(lines))
    )


def extract_body(text: Column | str) -> Column:
    """Return the first blank line and all lines after it."""
    return bind_once(
        _split_lines(text),
        lambda lines: F.slice(lines, _header_length(lines) + 1, F.size(lines)),
    )


def split_fields(line: Column | str) -> Column:
    return F.split(line, r"\|")


def filter_header_lines(
    header: Column, line_type: str, prefix_pattern: str = ""
) -> Column:
    """Return the `line_type` lines with at least three fields whose second field starts with `prefix_pattern`, if set."""
    return F.filter(
        header,
        lambda line: line.rlike(
            rf"\A\s*{line_type}\s*\|\s*+(?:{prefix_pattern})[^|]*\|"
        ),
    )


def last_header_fields(header: Column, line_type: str) -> Column:
    return split_fields(
        F.try_element_at(filter_header_lines(header, line_type), F.lit(-1))
    )


def header_field(fields: Column | str, index: int) -> Column:
    """Return the trimmed field at the 0-based `index` after the line type, or null if it is empty or missing."""
    return empty_to_null(strip(F.get(fields, index + 1)))


def count_short_lines(header: Column) -> Column:
    """Count the header lines that have too few fields to parse."""
    return F.size(F.filter(header, lambda line: ~line.rlike(r"\|[^|]*\|")))


def crashing_thread(crash_fields: Column) -> Column:
    return parse_unsigned_int(header_field(crash_fields, 2), 9).cast("int")


def cpu_kind(header: Column) -> Column:
    """Return a CPU description such as 'x86 with 4 cores', or null if the name or core count is missing."""

    def format_cpu(fields: Column) -> Column:
        name, cores = (header_field(fields, index).substr(1, 100) for index in (0, 2))
        return F.concat(name, F.lit(" with "), cores, F.lit(" cores"))

    return bind_once(last_header_fields(header, "CPU"), format_cpu)


def module_columns(fields: Column | str) -> dict[str, Column]:
    """Return the fields of a module line keyed by column name, plus an `is_main` flag."""
    columns = {
        name: header_field(fields, index) for index, name in enumerate(MODULE_FIELDS)
    }
    return columns | {
        "is_main": header_field(fields, len(MODULE_FIELDS)).eqNullSafe("1")
    }


def module_files(header: Column) -> Column:
    """Return the non-empty module file names in order of appearance."""
    return F.array_remove(
        F.transform(
            header, lambda line: F.regexp_extract(line, _MODULE_FILE_PATTERN, 1)
        ),
        "",
    )


def module_values(header: Column, field: str) -> Column:
    """Return `field` for each module in `module_files`, in the same order, with '' for missing values."""
    pattern = (
        _MODULE_FILE_PATTERN
        + r"[^|]*\|" * (MODULE_FIELDS.index(field) - 1)
        + _TRIMMED_FIELD_PATTERN
    )
    module_lines = F.filter(header, lambda line: line.rlike(_MODULE_FILE_PATTERN))
    return F.transform(module_lines, lambda line: F.regexp_extract(line, pattern, 2))


def _is_frame_line(line: Column) -> Column:
    separator_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("|")))
    return line.rlike(r"\A\s*[0-9]{1,9}\|[0-9]{1,9}\|") & (
        separator_count == len(FRAME_FIELDS) - 1
    )


def frame_lines(text: Column | str) -> Column:
    """Return the well-formed frame lines of all threads."""
    return F.filter(extract_body(text), _is_frame_line)


def frame_field(fields: Column | str, name: str) -> Column:
    """Return the raw value of a frame field. Only whitespace at the start and end of the line is trimmed."""
    value = F.get(fields, FRAME_FIELDS.index(name))
    whitespace = F.lit(ASCII_WHITE_SPACE)
    if name == FRAME_FIELDS[0]:
        return F.ltrim(value, whitespace)
    return F.rtrim(value, whitespace) if name == FRAME_FIELDS[-1] else value


def frame_columns(fields: Column | str) -> dict[str, Column]:
    """Return the typed fields of a frame line keyed by column name, with null for empty values."""
    columns = {name: empty_to_null(frame_field(fields, name)) for name in FRAME_FIELDS}
    return columns | {
        name: columns[name].cast("int") for name in ("thread_num", "frame_num")
    }


def frame_threads(frames: Column) -> Column:
    """Return the thread number of each frame line."""
    return F.transform(frames, lambda line: F.substring_index(line, "|", 1).cast("int"))


def first_thread_span(frames: Column, thread: Column) -> Column:
    """Return the 1-based `start` and `length` of a thread's first contiguous run of frames, or null if it has none."""

    def build_span(threads: Column, start: Column) -> Column:
        remaining = F.slice(threads, start, F.size(threads))
        next_thread_position = first_position(
            remaining, F.get(F.array_remove(remaining, F.get(remaining, 0)), 0)
        )
        length = F.coalesce(next_thread_position - 1, F.size(remaining))
        return F.when(
            start.isNotNull(), F.struct(start.alias("start"), length.alias("length"))
        )

    return bind_once(
        frame_threads(frames),
        lambda threads: bind_once(
            first_position(threads, thread), lambda start: build_span(threads, start)
        ),
    )


def first_source_path(frames: Column) -> Column:
    """Return the first non-empty source path in the frame lines, or '' if there is none."""

    def keep_first_path(acc: Column, line: Column) -> Column:
        return F.when(
            acc == "", frame_field(split_fields(line), "source_path")
        ).otherwise(acc)

    return F.aggregate(frames, F.lit(""), keep_first_path)


def remove_frames(text: Column, first: Column, last: Column) -> Column:
    """Remove frame lines `first` through `last` (1-based, inclusive), leaving the rest of the text unchanged."""

    def filter_body(lines: Column) -> Column:
        def drop_frames_in_range(index_range: Column) -> Column:
            return F.filter(
                lines,
                lambda line, i: ~(
                    i.between(index_range[0], index_range[1]) & _is_frame_line(line)
                ),
            )

        frame_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_frame_line(line), i))
        )
        bounds = bind_once(
            frame_indices,
            lambda indices: F.array(
                F.get(indices, first - 1), F.get(indices, last - 1)
            ),
        )
        return bind_once(bounds, drop_frames_in_range)

    return F.concat_ws(
        "\n", extract_header(text), bind_once(extract_body(text), filter_body)
    )
