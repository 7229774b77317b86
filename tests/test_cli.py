import json
from datetime import timedelta

import pytest

from crashlens import cli
from crashlens.operators.search import Criteria, TermFilter
from tests.rows import march_datetime, report, values


def options(*arguments):
    parsed = vars(cli.build_parser().parse_args(arguments))
    return {
        name: value
        for name, value in parsed.items()
        if name not in ("entry_point", "where", "result", "data_dir")
    }


def test_options_are_parsed_to_keyword_argument_types():
    assert options(
        "refresh_signature_windows",
        "in",
        "--size",
        "30m",
        "--as-of",
        "2024-03-12T10:00",
    ) == {
        "size": timedelta(minutes=30),
        "as_of": march_datetime(12, 10),
    }
    assert options("top_crasher_trends", "in", "--version-ids", "1", "2") == {
        "version_ids": [1, 2]
    }
    searches = {
        "mine": {
            "start": "2024-03-05",
            "products": "Quillon",
            "signature": {"mode": "exact", "terms": ["a"]},
        }
    }
    assert options("filter_reports", "in", "--searches", json.dumps(searches)) == {
        "searches": {
            "mine": Criteria(
                march_datetime(5),
                products=("Quillon",),
                signature=TermFilter("exact", ("a",)),
            )
        }
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["search_signatures", "in", "--criteria", '{"colour": 1}'],
            "Criteria has no colour",
        ),
        (["refresh_signature_windows", "in", "--size", "soon"], "is not a duration"),
        (["prune_final_betas", "in"], "required: --out-dir"),
    ],
)
def test_invalid_options_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        options(*arguments)
    assert complaint in capsys.readouterr().err


def test_command_writes_result_as_parquet(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "module_adoption",
            inputs(reports=[report(1)]),
            "--prefix",
            "x",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "module_file") == [
        "no_module"
    ]
