"""CSV deliveries loaded file by file; all rows are made up for the test."""

from __future__ import annotations

from pathlib import Path

from marquee.streaming.landing import landed_rows, rejected_files, start_csv_landing
from tests.helpers import collect, normalise


def test_each_file_lands_once_by_its_own_header(spark, scratch):
    landing = Path(scratch, "landing")
    landing.mkdir()

    def run():
        start_csv_landing(
            spark, str(landing), f"{scratch}/table", f"{scratch}/rejected", f"{scratch}/progress", max_files_per_trigger=2
        ).awaitTermination()
        return normalise(collect(landed_rows(spark, f"{scratch}/table")))

    (landing / "a.csv").write_text('userId,movieId,rating,timestamp\n1, 07,"4,5",100\n1, 07,"4,5",100\n')
    (landing / "b.csv").write_text('rating,timestamp,movieId,userId\n3.5 ,200,"say ""hi""",2\n"",300,,3\n')
    (landing / "c.csv").write_text("userId,movieId,timestamp\n9,9,9\n")
    (landing / "d.csv").write_text("")
    first = [("1", " 07", "4,5", "100")] * 2 + [("2", 'say "hi"', "3.5 ", "200"), ("3", None, None, "300")]
    assert run() == normalise(first)
    lacking = {Path(path).name: missing for path, missing in collect(rejected_files(spark, f"{scratch}/rejected"))}
    assert lacking == {"c.csv": ["rating"]}

    # Files that were read must not be read again.
    (landing / "a.csv").write_text("changed\n")
    (landing / "e.csv").write_text("timestamp,userId,rating,movieId\n400,4,5,8\n")
    assert run() == normalise([*first, ("4", "8", "5", "400")])
