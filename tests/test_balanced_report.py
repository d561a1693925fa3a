from wordstream.operators.report import balanced_labels


def test_labels_add_up_to_a_hundred(spark):
    rows = [("a", i, None, 1) for i in range(1, 8)] + [("b", 1, "x", 0), ("b", 2, "x", None), ("c", 1, "x", 1), ("c", 2, "y", 0)]
    rows += [("c", 3, "z", -5), ("c", 1, "x", 1), ("d", 1, None, 2 ** 62), ("d", 2, None, 2 ** 62), ("d", 3, None, 2 ** 62)]
    got = balanced_labels(spark.createDataFrame(rows, "report_id string, slice_no int, label string, amount long"))
    labels = {(r.report_id, r.slice_no): r.share_label for r in got.collect()}
    assert [labels["a", i] for i in range(1, 8)] == ["14.3%"] * 6 + ["14.2%"]
    assert [labels["d", i] for i in range(1, 4)] == ["33.4%", "33.3%", "33.3%"]
    assert labels["b", 1] is None and labels["b", 2] is None
    assert (labels["c", 1], labels["c", 2], labels["c", 3]) == ("100.0%", "0.0%", None) and len(labels) == 15
