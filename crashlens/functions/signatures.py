"""Generation of crash signatures from stack frames. Crashes are bucketed by signature."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.arrays import bind_once, first_position
from crashlens.functions.stack_text import (
    frame_field,
    header_field,
    filter_header_lines,
    split_fields,
)
from crashlens.functions.text import any_of, empty_to_null, null_to_empty, replace_all

MAX_SIGNATURE_FRAMES = 30
MAX_SIGNATURE_LENGTH = 255
NO_FLASH = "[blank]"

# Flash plugin file names; groups 1 and 3 may capture the version.
_FLASH_MODULE_PATTERN = (
    r"(?s)\A(?:NPSWF32\.dll|libflashplayer(.*)\.(.*)|Flash ?Player-?(.*))"
)
_FLASH_MODULE_PREFIX_PATTERN = "NPSWF32|libflashplayer|Flash"
# An integer argument of a C++ template.
_TEMPLATE_INTEGER_PATTERN = r"(<|, )[0-9]+[uUlL]?([^A-Za-z0-9_])"
_GROUP_REFERENCE_PATTERN = re.compile(r"\\[1-9k]|\(\?<[A-Za-z]")


@dataclass(frozen=True)
class SignatureRules:
    """Rules for generating signatures. Patterns are Java regular expressions anchored at the start of a name.

    irrelevant: frames to exclude from signatures.
    prefix: frames too generic to identify a crash, so the next frame is appended.
    line_number: functions large enough that the source line number is included in the frame name.
    sentinels: frames that start a signature, each mapped to another frame that must also be present, or None.
    flash_builds: lookup table from `debug_id` to Flash `version`, for modules that do not report a version.
    """

    irrelevant: Sequence[str] = ()
    prefix: Sequence[str] = ()
    line_number: Sequence[str] = ()
    sentinels: Mapping[str, str | None] = field(default_factory=dict)
    flash_builds: DataFrame | None = field(default=None, compare=False)
    double_quotes: bool = True


def build_prefix_regex(*patterns: str) -> str:
    """Combine the patterns into one regex that matches any of them at the start of a string."""
    return r"(?d)\A(?:" + "|".join(f"(?:{pattern})" for pattern in patterns) + ")"


def _starts_with_any(name: Column, patterns: Sequence[str]) -> Column:
    # Combining patterns renumbers their groups, so those with backreferences or named groups are matched separately.
    standalone = [
        build_prefix_regex(pattern)
        for pattern in patterns
        if _GROUP_REFERENCE_PATTERN.search(pattern)
    ]
    combinable = [
        pattern for pattern in patterns if not _GROUP_REFERENCE_PATTERN.search(pattern)
    ]
    return any_of(
        name.rlike(pattern)
        for pattern in standalone
        + ([build_prefix_regex(*combinable)] if combinable else [])
    )


def _normalize_frame_name(
    fields: Column, lowercase_module: Column, rules: SignatureRules
) -> Column:
    module, function, path, line, instruction = (
        frame_field(fields, name)
        for name in (
            "module_file",
            "function_name",
            "source_path",
            "source_line",
            "instruction",
        )
    )
    normalized = F.when(
        _starts_with_any(function, rules.line_number), F.concat_ws(":", function, line)
    ).otherwise(function)
    for pattern, replacement in (
        (" (?=[*&,])", ""),
        (",(?! )", ", "),
        (_TEMPLATE_INTEGER_PATTERN, "$1int$2"),
    ):
        normalized = F.regexp_replace(normalized, pattern, replacement)
    file_name = F.regexp_replace(F.rtrim(path, F.lit("/\\")), r"(?s)\A(?:.*\\|.*/)", "")
    return (
        F.when(function != "", normalized)
        .when((path != "") & (line != ""), F.concat_ws("#", file_name, line))
        .otherwise(
            F.concat_ws(
                "@",
                F.when(lowercase_module, F.lower(module)).otherwise(module),
                instruction,
            )
        )
    )


def frame_names(frames: Column, os_name: Column, rules: SignatureRules) -> Column:
    """Map each frame line to its normalized function name, falling back to file#line and then module@address."""
    return bind_once(
        F.coalesce(os_name == "Windows NT", F.lit(True)),
        lambda lowercase: F.transform(
            F.transform(frames, split_fields),
            lambda fields: _normalize_frame_name(fields, lowercase, rules),
        ),
    )


def _sentinel_position(names: Column, rules: SignatureRules) -> Column:
    positions = [
        F.when(
            (
                F.lit(True)
                if required_frame is None
                else F.array_contains(names, required_frame)
            ),
            first_position(names, name),
        )
        for name, required_frame in rules.sentinels.items()
    ]
    return F.coalesce(F.array_min(F.array(*positions)), F.lit(1))


def build_signature(names: Column, is_hang: Column, rules: SignatureRules) -> Column:
    """Concatenate the relevant frame names from the first sentinel through the first non-prefix frame."""

    def append_frame(acc: Column, name: Column) -> Column:
        next_acc = F.struct(
            F.array_append(acc["names"], name).alias("names"),
            (~_starts_with_any(name, rules.prefix)).alias("complete"),
        )
        return F.when(
            acc["complete"] | _starts_with_any(name, rules.irrelevant), acc
        ).otherwise(next_acc)

    def format_signature(text: Column) -> Column:
        truncated = F.concat(text.substr(1, MAX_SIGNATURE_LENGTH - 3), F.lit("..."))
        signature = F.when(F.length(text) > MAX_SIGNATURE_LENGTH, truncated).otherwise(
            text
        )
        if rules.double_quotes:
            signature = replace_all(signature, {"'": "''"})
        return F.when(text != "", signature).otherwise(null_to_empty(F.get(names, 0)))

    initial_acc = F.expr(
        "named_struct('names', cast(array() AS array<string>), 'complete', false)"
    )
    selected_names = F.aggregate(
        F.slice(names, _sentinel_position(names, rules), F.size(names)),
        initial_acc,
        append_frame,
    )["names"]
    return bind_once(
        F.concat(
            F.when(is_hang, "hang | ").otherwise(""),
            F.array_join(selected_names, " | "),
        ),
        format_signature,
    )


def extract_flash_modules(header: Column) -> Column:
    """Extract each Flash module's `debug_id` and `stated` version, taken from its version field or file name."""

    def parse_flash_module(fields: Column) -> Column:
        file_name = header_field(fields, 0)
        stated_version = F.coalesce(
            header_field(fields, 1),
            empty_to_null(F.regexp_extract(file_name, _FLASH_MODULE_PATTERN, 1)),
            empty_to_null(F.regexp_extract(file_name, _FLASH_MODULE_PATTERN, 3)),
        )
        return F.when(
            file_name.rlike(_FLASH_MODULE_PATTERN),
            F.struct(
                header_field(fields, 3).alias("debug_id"),
                stated_version.alias("stated"),
            ),
        )

    candidates = F.transform(
        filter_header_lines(header, "Module", _FLASH_MODULE_PREFIX_PATTERN),
        split_fields,
    )
    return F.array_compact(F.transform(candidates, parse_flash_module))
