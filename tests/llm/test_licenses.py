"""License notices, against plain containment of word runs."""

from blobcatalog.llm import licenses

from llm.texts import text

#: The usual headers of source files and a few look-alikes.
TEXTS = [
    '/* Copyright\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance */',
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
    "// it under the terms of the GNU Lesser General Public License as published\n// by the Free Software Foundation; either\n"
    "// version 2.1 of the License, or (at your option) any later version.",
    " * Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software and associated documentation files (the\n"
    ' * "Software"), to deal in the Software without restriction, including',
    "This work is licensed under the GNU General Public License, version 2.",
    "a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-NC 4.0.",
    "Licensed under the Apache License, Version 1.1", "The MIT License is short. Permission is hereby granted to enter.", "", None, "one two",
    text(2000, 20) + " RELEASED under\tthe MIT License. " + text(2000, 21) + " licensed under the apache license version 2.0 " + text(50, 22),
]


def runs(value):
    words = licenses.notice_words(value or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_notices_equal_plain_containment(spark):
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")).collect()
    want = {}
    for i, value in enumerate(TEXTS):
        held = runs(value)
        for name, notices in licenses.NOTICES.items():
            share = max(len(runs(n) & held) / len(runs(n)) for n in notices)
            if share >= 0.8:
                want[i, name] = round(share, 6)
    assert {(r.doc_id, r.license): round(r.containment, 6) for r in got} == want
    assert sorted(want) == [(0, "Apache-2.0"), (1, "GPL-3.0"), (2, "LGPL-2.1"), (3, "MIT"), (4, "GPL-2.0"), (5, "CC-BY-SA-4.0"), (6, "CC-BY-NC-4.0"),
                            (12, "Apache-2.0"), (12, "MIT")]
