"""Ready queries over small tables made up for the test, with rows worked out by hand."""

from wordstream.plans import traffic

from tests.conftest import records_frame, utc


def test_duplicate_payloads_point_to_the_lowest_offset_in_reach(spark, tmp_path):
    at = lambda s, us=0: utc(2026, 5, 4, 0, s // 60, s % 60, us)
    rows = [(at(298), "a", "t", 0, 1, "k"), (at(301), "a", "t", 0, 2, "k"), (at(303), "a", "t", 0, 3, "k"),
            (at(306), "a", "t", 0, 4, "k"), (at(306, 1), "a", "t", 0, 5, "k"), (at(306), "a", "t", 1, 6, "k"),
            (at(306), "a", "t", 0, 7, None), (at(307), "a", "t", 0, 8, None), (at(307), None, "t", 0, 9, "k"),
            (at(307), None, "t", 0, 10, "k"), (at(302), "a", "t", 0, 11, "k"), (at(301), "a", "t", 0, 2, "k"),
            (at(900), "a", "t", 0, 12, "k")]
    records_frame(spark, rows).write.parquet(f"{tmp_path}/topic_records.parquet")
    found = {r.offset: r.original_offset for r in traffic.duplicate_payloads(spark, str(tmp_path)).collect()}
    assert found == {2: 1, 3: 1, 4: 2, 5: 3, 8: 7, 11: 1}
