import re

from skewlens.llm import licenses
from tests.llm.samples import ODD_TEXTS, documents, empty, rows, texts

NOTICE = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
          "documentation files, to deal in it.")


def brute_force(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        hits = [i for i in range(len(found)) if found[i:i + len(own)] == own]
        places += hits
        labels |= {label} if hits else set()
    best, more = 0.0, set()
    for start in range(0, max(1, len(found)), 32):
        block = set(found[start:start + 64])
        for label, notice, named in licenses.NOTICES:
            own = set(licenses._words(notice))
            share = len(own & block) / len(own)
            if share >= 0.8 and re.search(f" ({named}) ", f" {' '.join(found[start:start + 64])} "):
                best, more = max(best, share), more | {label}
    return (len(found), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | more)), 1.0 if places else best)


def test_matches_brute_force(spark):
    filler = texts(30, seed=4)
    made = [NOTICE, filler[0] + "\n" + NOTICE + "\n" + filler[1], "The MIT License. mit-license, MIT licensed", "GNU general\npublic LICENSE gnu general public license",
            "cc by cc by", "cc-by", filler[2] + " licensed under the apache licence, version 2.0", "Mİt license", "mit license " * 50, "Licensed under CC BY-NC 4.0."]
    made += filler + ODD_TEXTS
    docs = documents(spark, [(i, t) for i, t in enumerate(made)] + [(0, NOTICE), (None, NOTICE)])
    found = rows(licenses.scan(docs))
    assert len(found) == len(made) + 2
    for row in found:
        text = NOTICE if row["doc_id"] is None else made[row["doc_id"]]
        assert tuple(row[k] for k in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")) == brute_force(text), text


def test_no_documents(spark):
    assert licenses.scan(empty(spark)).count() == 0


def test_notice_needs_the_words_that_name_its_licence(spark):
    gpl = "redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    program = "This program is free software: you can " + gpl
    expected = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc", "Licensed under CC BY-NC-SA 4.0": "cc-by",
        "This work is licensed under the GNU General Public License, version 2. See chapter 3.": "gpl",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3",
        "Licensed under the GNU Lesser General Public License, version 3": "",
        program.format("", 2): "gpl", program.format("", 3): "gpl,gpl-3", program.format("Lesser ", 3): "lgpl",
        "Released under the BSD License": "", "Released under the MIT/X11 License": "mit",
        "Wir fahren mit dem Zug. Released under the Apache License, Version 2.0.": "apache",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "",
        NOTICE: "mit", NOTICE.replace("any person", "any person or organization"): "",
    }
    found = {r["doc_id"]: r for r in rows(licenses.scan(documents(spark, list(enumerate(expected)))))}
    assert {text: found[i]["labels"] for i, text in enumerate(expected)} == expected
    assert all((found[i]["score"] >= 0.8) == (labels != "") for i, labels in enumerate(expected.values()))
