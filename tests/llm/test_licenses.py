"""License phrases against a search word by word, and notices that differ a little."""

from __future__ import annotations

import re

from fraglens.llm import licenses

from .rows import documents

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEXTS = ["All rights reserved. all RIGHTS, reserved all rights", "CC BY, cc-by; cc by cc by", None, "", "...", "general public licence", "İ cc BY é general\x00public license",
         "word " * 30000 + "cc by", "all", "rights reserved " * 4000 + "all rights reserved", "all rights all rights reserved"]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_stand_where_their_words_do(spark):
    docs = documents(spark, TEXTS)
    docs = docs.unionByName(docs.where("doc_id < 3")).selectExpr("*", "'x' key", "'y' places", "'z' words")
    rows = licenses.scan_licenses(docs, PHRASES, {}).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        words = words_of(TEXTS[row.doc_id - 1])
        wanted = [(k, k + len(p.split()), label) for p, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        assert row.n_words == len(words) and [(s.start, s.end, s.label) for s in row.spans] == sorted(wanted)


def test_notices_may_differ_a_little(spark):
    texts = ["Released under the MIT License!", "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             "Redistribution and use in source or binary forms, with or without any modification, are permitted provided", "licensed under the weather", None]
    rows = {r.doc_id: [(s.label, round(s.share, 2)) for s in r.spans] for r in licenses.scan_licenses(documents(spark, texts), {}).collect()}
    assert rows[1] == [("mit", 1.0)] and rows[2] == [("gpl-3.0", 1.0)] and rows[3] == [("cc-by-nc-4.0", 1.0)]
    assert not rows[4] and not rows[5] and not rows[6]
    longer = "permission is hereby granted, free of charge, to any other person obtaining a copy of this software"
    assert [(s.label, s.share < 1) for s in licenses.scan_licenses(documents(spark, [longer]), {}).first().spans] == [("mit", True)]


def test_no_texts_or_templates(spark):
    assert licenses.scan_licenses(documents(spark, []), PHRASES).isEmpty()
    assert licenses.scan_licenses(documents(spark, ["cc by"]), {}, {}).first().spans == []
