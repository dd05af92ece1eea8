"""Golden reports: hand-written delivered files through the command-line job.

The files are made up for the test. They carry the dirt the reports must
handle: padded and upper-case fields, a quoted ';' that shifts fields, short
and long lines, blank lines, a file without a header, invalid numbers
(N/A, 1,5, inf, nan), NaN, Java-only spellings (3d, 0x1p3) and an
all-negative group. Expected lines are written out in full; a tab is shown as
``\\t``.
"""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from tradelens.cli import main, run
from tradelens.plans.delivered_reports import REPORT_NAMES

EDGE_A = "\n".join(
    [
        "country;year;field_2;field_3;flow;price;field_6;field_7;amount;category",
        "Brazil;2016;x;x;Export;100;x;x;10;animals",
        " BRAZIL ; 2016 ;x;x; export ; 299.625 ;x;x; 20 ; animals",
        "Brazil;2016;x;x;Import;0.125;x;x;5;cereals",
        "Brazil;2015;x;x;Re-Export;2e7;x;x;0;cereals",
        "Brazil;2015;x;x;Export;N/A;x;x;;cereals",
        "Brazil;;x;x;Export;40;x;x;7;animals",
        "Brazil;2016.0;x;x;Import;1;x;x;1,5;",
        "Brazil",
        "Chile;2016;x;x;Import;9;x;x;-3;fish",
        "Chile;2016;x;x;Import;9;x;x;-8;fish;extra",
        'Peru;2014;x;"a;b";Export;5;x;x;6;fish',
        ";2014;x;x;;5;x;x;6;fish",
        "",
        ";;;;;;;;;",
    ]
) + "\n"

# No header: its first record is dropped like any first line.
EDGE_B = "\n".join(
    [
        "Brazil;2016;x;x;Export;999;x;x;999;animals",
        "Brazil;2015;x;x;Export;60",
        "Brazil;2015;x;x;Export;inf;x;x;nan;cereals",
    ]
) + "\n"

EDGE_EXPECTED = {
    "brazil_transaction_count": ["Brazil\t10"],
    "transactions_by_year": ["2014\t2", "2015\t4", "2016\t5", "2016.0\t1"],
    "transactions_by_category": ["6\t1", "animals\t3", "cereals\t4", "fish\t3"],
    "transactions_by_flow": ["Export\t5", "Import\t4", "Re-Export\t1", 'b"\t1', "export\t1"],
    "brazil_avg_price_by_year": ["\t40.0", "2015\t1.000003E7", "2016\t133.25", "2016.0\t1.0"],
    "brazil_price_range_2016": ["Brazil2016Stats\tMin: 0.13, Max: 299.63"],
    "brazil_export_avg_price_by_year": ["\t40.0", "2015\t60.0", "2016\t199.8125"],
    "amount_range_by_country_year": [
        "BRAZIL\t2016\tMinAmount: 20.00, MaxAmount: 20.00",
        "Brazil\t2015\tMinAmount: 0.00, MaxAmount: 0.00",
        "Brazil\t2016\tMinAmount: 5.00, MaxAmount: 10.00",
        "Chile\t2016\tMinAmount: -8.00, MaxAmount: -3.00",
    ],
}

NONFINITE = "\n".join(
    [
        "country;year;field_2;field_3;flow;price;field_6;field_7;amount;category",
        "Brazil;2016;x;x;Export;1;x;x;1;k",
        "Brazil;2016;x;x;Export;NaN;x;x;NaN;k",
        "Brazil;2016;x;x;Export;3d;x;x;0x1p3;k",
    ]
) + "\n"

NONFINITE_EXPECTED = {
    "brazil_avg_price_by_year": ["2016\tNaN"],
    "brazil_price_range_2016": ["Brazil2016Stats\tMin: 1.00, Max: 3.00"],
    "brazil_export_avg_price_by_year": ["2016\tNaN"],
    "amount_range_by_country_year": ["Brazil\t2016\tMinAmount: NaN, MaxAmount: NaN"],
}


def _write(folder: str, files: dict[str, str]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        path = os.path.join(folder, name)
        if name.endswith(".gz"):
            with gzip.open(path, "wt", encoding="utf-8") as handle:
                handle.write(text)
        else:
            with open(path, "w", encoding="utf-8") as handle:
                handle.write(text)
    return folder


def read_report(folder: str) -> list[str]:
    """Lines of a written report, reading its part files in name order."""
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


def test_edge_files_give_golden_reports(spark, scratch_dir):
    source = _write(os.path.join(scratch_dir, "edge"), {"a.csv": EDGE_A, "b.csv": EDGE_B})
    out = os.path.join(scratch_dir, "reports")
    written = run(spark, "all", source, out)
    assert set(written) == set(REPORT_NAMES)
    for name, expected in EDGE_EXPECTED.items():
        assert read_report(written[name]) == expected, name


def test_compressed_input_reads_like_plain(spark, scratch_dir):
    source = _write(os.path.join(scratch_dir, "gz"), {"a.csv.gz": EDGE_A, "b.csv": EDGE_B})
    out = os.path.join(scratch_dir, "year")
    run(spark, "transactions_by_year", source, out)
    assert read_report(out) == EDGE_EXPECTED["transactions_by_year"]


def test_nan_and_java_spellings(spark, scratch_dir):
    source = _write(os.path.join(scratch_dir, "nonfinite"), {"n.csv": NONFINITE})
    written = run(spark, "all", source, os.path.join(scratch_dir, "out"))
    for name, expected in NONFINITE_EXPECTED.items():
        assert read_report(written[name]) == expected, name


def test_header_only_input_gives_empty_reports(spark, scratch_dir):
    source = _write(os.path.join(scratch_dir, "empty"), {"h.csv": "country;year;a;b;flow;price;c;d;amount;category\n"})
    written = run(spark, "all", source, os.path.join(scratch_dir, "out"))
    for name in REPORT_NAMES:
        assert read_report(written[name]) == [], name


def test_blank_first_line_keeps_header_as_data(spark, scratch_dir):
    text = "\ncountry;year;a;b;flow;price;c;d;amount;category\nBrazil;2016;x;x;Export;5;x;x;1;k\n"
    source = _write(os.path.join(scratch_dir, "blank"), {"f.csv": text})
    out = os.path.join(scratch_dir, "year")
    run(spark, "transactions_by_year", source, out)
    assert read_report(out) == ["2016\t1", "year\t1"]


def test_existing_output_is_refused(spark, scratch_dir):
    source = _write(os.path.join(scratch_dir, "edge"), {"a.csv": EDGE_A})
    out = os.path.join(scratch_dir, "taken")
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        run(spark, "transactions_by_year", source, out)
    assert main(["transactions_by_year", source, out]) == 1
    assert os.listdir(out) == []


def test_quoted_separators_are_repaired_on_request(spark, scratch_dir):
    text = "\n".join([
        "country;year;field_2;field_3;flow;price;field_6;field_7;amount;category",
        'Peru;2014;x;"a;b";Export;5;x;x;6;fish',
        'Peru;2014;x;"a;"b";c";Export;5;x;x;7;fish',
        '"Korea; South";2014;x;"";Export;5;x;x;8;fish',
        'Peru;2014;x;"open;Import;5;x;x;9;fish',
        'Peru;2014;x;in "a;b;5;x;x;10;fish',
        '";";2014;x;x;Import;5;x;x;11;"fish"',
    ]) + "\n"
    source = _write(os.path.join(scratch_dir, "quoted"), {"q.csv": text})
    out = os.path.join(scratch_dir, "out")
    written = run(spark, "all_repaired", source, out)
    # The second line's text ends before its 'b', where a quote first stands before a separator.
    assert read_report(written["transactions_by_flow"]) == ['Export\t2', 'Import\t2', 'b\t1', 'c"\t1']
    assert read_report(written["transactions_by_category"]) == ['"fish"\t1', "7\t1", "fish\t4"]
    assert main(["all_repaired", source, out]) == 1


def test_usage_errors_exit_non_zero(spark, scratch_dir):
    assert main(["transactions_by_year"]) == 2
    assert main(["no_such_report", scratch_dir, os.path.join(scratch_dir, "x")]) == 1


def test_module_entry_point_runs_as_a_job(scratch_dir):
    """``python -m tradelens`` in its own process: report written, then refused."""
    import subprocess
    import sys

    source = _write(os.path.join(scratch_dir, "edge"), {"a.csv": EDGE_A, "b.csv": EDGE_B})
    out = os.path.join(scratch_dir, "by_flow")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    command = [sys.executable, "-m", "tradelens", "transactions_by_flow", source, out]
    first = subprocess.run(command, env=env, capture_output=True, text=True, timeout=600)
    assert first.returncode == 0, first.stderr[-2000:]
    assert read_report(out) == EDGE_EXPECTED["transactions_by_flow"]
    second = subprocess.run(command, env=env, capture_output=True, text=True, timeout=600)
    assert second.returncode == 1 and "already exists" in second.stderr
