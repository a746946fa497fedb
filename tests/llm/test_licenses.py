"""Licence notices planted in documents that the model has not seen."""

from shelfwise.llm.licenses import find_notices, train_notices

NOTICES = {"Released under the MIT License.": "MIT", "licensed under the Apache License, version 2.0": "Apache",
           "This work is licensed under the GNU General Public License, version 3.": "GPL", "Licensed under CC BY-NC 4.0.": "CC"}
OTHERS = {"All rights reserved.": ["All rights reserved"], "SPDX-License-Identifier: MPL-2.0": ["MPL"],
          "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache", "MIT"], "Released under the ISC License": ["ISC"],
          "This is free and unencumbered software released into the public domain.": ["Unlicense"],
          "This work is licensed under the Northern Data License, version 2.": ["unknown"],
          "SPDX-License-Identifier: Northern-1.0": ["unknown"], "The minister said the licence fee would rise next year.": []}

# Full notices as files carry them, wrapped and with blank lines between.
WRAPPED = {
    "Apache": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
    "BSD": """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.""",
    "MIT": """Copyright (c) 2021 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""}
SHORT = {"This library is MIT licensed.": "MIT", "License: MIT": "MIT", "License: Apache-2.0": "Apache", "GPL licensed": "GPL"}


def test_whole_and_short_notices_have_one_family(spark, tiny):
    model = train_notices(spark.read.parquet(f"{tiny}/documents.parquet"))
    cases = [(text, family) for family, text in WRAPPED.items()] + list(SHORT.items())
    cases += [("\n".join(f"// {line}" for line in text.split("\n")), family) for family, text in WRAPPED.items()]
    made = spark.createDataFrame([(i, f"A line before.\n\n{text}\n\nThe work goes on.") for i, (text, _) in enumerate(cases)],
                                 "doc_id long, text string")
    got = {r.doc_id: [n.family for n in r.n] for r in find_notices(made, model, ["doc_id"], "n").collect()}
    assert [got[i] for i in range(len(cases))] == [[family] for _, family in cases]


def test_planted_notices(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train_notices(docs)
    rows = [(i, f"Some first line\n\n{notice}\nmore text") for i, notice in enumerate(NOTICES)]
    rows += [(10, None), (11, ""), (12, "The licence was granted to the driver of the bus."), (13, "word " * 50_000), (14, "é\n"),
             (15, "\n".join(NOTICES)), (15, "\n".join(NOTICES))]
    made = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, family int")
    got = [(r.doc_id, [(n.family, n.line) for n in r.n]) for r in find_notices(made, model, ["doc_id"], "n").collect()]
    assert got[:4] == [(i, [(family, 2)]) for i, family in enumerate(NOTICES.values())]
    assert [n for _, n in got[4:9]] == [[]] * 5
    assert got[9] == got[10] == (15, list(zip(NOTICES.values(), range(4))))
    assert find_notices(made.limit(0), train_notices(made.limit(0)), ["doc_id"], "n").count() == 0
    found = {r.doc_id for r in find_notices(docs, model, ["doc_id"], "n").where("size(n) > 0").collect()}
    named = {r.doc_id for r in docs.where("text rlike '(?i)licensed under|MIT License|All rights reserved'").select("doc_id").collect()}
    assert found == named


def test_notices_of_all_families(spark, tiny):
    model = train_notices(spark.read.parquet(f"{tiny}/documents.parquet"))
    made = spark.createDataFrame([(i, f"Some first line\n{notice}") for i, notice in enumerate(OTHERS)], "doc_id long, text string")
    got = {r.doc_id: [n.family for n in r.n] for r in find_notices(made, model, ["doc_id"], "n").collect()}
    assert [got[i] for i in range(len(OTHERS))] == list(OTHERS.values())
