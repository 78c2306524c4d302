from riskloom.llm import license_scan
from tests.llm.rows import ODD, documents, prose


def test_phrases_and_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
    texts = [
        (1, "See the MIT License. mit-license! The MIT  license"),
        (2, f"{prose(1, 50)}\n{mit}\n{prose(2, 50)}"),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, mit.replace("free of charge", "for a small fee")),
        (5, "a license by mit, cc from gnu"),
        (6, "xmit license"),
    ]
    rows = {r.doc_id: r for r in license_scan.scanned(documents(spark, texts)).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (3, 2, 7, "mit")
    assert (rows[2].n_base, rows[2].first_word, rows[2].base_labels, rows[2].labels) == (0, None, "", "mit")
    assert rows[2].score == 1
    assert (rows[3].base_labels, rows[3].labels) == ("cc-by", "cc-by,cc-by-nc")
    assert all(rows[i].labels == "" and rows[i].n_base == 0 for i in (4, 5, 6))


def test_a_missing_or_added_word_does_not_lose_a_notice(spark):
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    bsd = "Redistribution and use in source and binary forms, with or even without modification, are permitted"
    rows = license_scan.scanned(documents(spark, [(1, isc), (2, f"{prose(1, 30)} {bsd}")])).collect()
    assert {r.doc_id: r.labels for r in rows} == {1: "isc", 2: "bsd"}


def test_a_notice_is_found_whatever_else_the_table_holds(spark):
    reworded = "Redistribution or use of source and binary forms, with and without any modification, is permitted"
    exact = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    for others in ([], ["modification are permitted"], [exact], [exact, "forms binary source use redistribution with or without and in"]):
        rows = license_scan.scanned(documents(spark, enumerate([reworded, *others]))).collect()
        assert {r.doc_id: r.labels for r in rows}[0] == "bsd"


def test_odd_rows(spark):
    rows = license_scan.scanned(documents(spark, ODD)).collect()
    assert sorted(r.n_words for r in rows)[:4] == [0, 0, 0, 0]
    assert all(r.labels == "" and r.score == 0 and r.first_word is None for r in rows)
    assert license_scan.scanned(documents(spark, [])).count() == 0
