"""Licence notices of related licences, whole and edited, in texts made up for the test."""

import pytest

from ontoloom.llm.license_scan import NOTICES, scan_licenses


@pytest.mark.parametrize("change", [lambda t: t, lambda t: t.replace("This ", "The ", 1), lambda t: t.upper().replace(" ", "\n")])
def test_each_notice_gives_its_own_label_only(spark, change):
    names = list(NOTICES)
    texts = [(i, f"Some words before. {change(NOTICES[n])}. And some words after it.") for i, n in enumerate(names)]
    found = scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {names[r.doc_id]: r.labels for r in found.collect()} == {n: n for n in names}


def test_notices_that_follow_each_other_all_count(spark):
    text = ". ".join([NOTICES["agpl"], NOTICES["cc-by-nc-nd"], NOTICES["gpl"], "Used under the MIT license"])
    rows = [(1, text), (2, "nothing of the kind"), (3, None)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].labels, found[1].base_labels, found[1].n_base) == ("agpl,cc-by-nc-nd,gpl,mit", "mit", 1)
    assert (found[2].labels, found[3].labels, found[3].n_words) == ("", "", 0)
