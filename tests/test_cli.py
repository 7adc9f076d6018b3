"""The command-line runner finds every job and runs one with parameters."""

from __future__ import annotations

from kestrel.__main__ import _value, main


def test_values_are_typed():
    assert _value("50") == 50 and _value("0.97") == 0.97 and _value("TMIN") == "TMIN"
    assert _value("1:70,1:2") == ((1, 70), (1, 2))


def test_runs_a_job_into_parquet(spark, tables_small, scratch_dir):
    out = f"{scratch_dir}/out"
    assert main(["degrees_of_separation_job", tables_small, "--param", "source=1", "--param", "target=2",
                 "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert (row.source, row.target) == (1, 2)


def test_reads_a_raw_file_into_a_table(spark, scratch_dir):
    with open(f"{scratch_dir}/people.csv", "w") as f:
        f.write("0,Ann,30,10\n1,Bo,31,15\n")
    assert main(["read_people", f"{scratch_dir}/people.csv", "--output", f"{scratch_dir}/people.parquet"]) == 0
    rows = spark.read.parquet(f"{scratch_dir}/people.parquet").collect()
    assert sorted(map(tuple, rows)) == [(0, "Ann", 30, 10), (1, "Bo", 31, 15)]
