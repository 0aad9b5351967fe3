import pytest

from hirelens.llm.licences import TEMPLATES, scan_licences

FILES = [
    ("LICENSE", "MIT License\n\n" + TEMPLATES[1][1], "MIT", "header"),
    ("a/LICENCE.txt", "Licensed under the Apache License, Version 2.0 (the License)", "Apache-2.0", "header"),
    ("a/b/c/x.py", "print(1)", "Apache-2.0", "inherited"),
    ("a/y.py", "# This file is licensed under the GNU General Public License, version 3.\nprint()", "GPL-3.0", "header"),
    ("ab/z.py", "", "MIT", "inherited"),
    ("ab/z.py", "", "MIT", "inherited"),
    ("top.py", None, "MIT", "inherited"),
    (None, "Licensed under CC BY-NC 4.0. More text.", "CC-BY-NC-4.0", "header"),
    (None, None, None, None),
    ("a/b/long.txt", "word " * 50_000 + ". You need a driving licence to rent a car. " + "licence " * 9000, "Apache-2.0", "inherited"),
    ("ab/notes/COPYING", "nothing here", "MIT", "inherited"),
]


def test_headers_and_nearest_directories(spark):
    rows = [(i, p, t, "x", 0) for i, (p, t, *_) in enumerate(FILES)]
    files = spark.createDataFrame(rows, "id int, path string, text string, own string, directory int")
    got = {r.id: (r.licence, r.found) for r in scan_licences(files, ["id", "directory"]).collect()}
    assert got == {i: tuple(f[2:]) for i, f in enumerate(FILES)}
    assert scan_licences(files.limit(0), ["id"]).count() == 0


def test_every_template_finds_itself(spark):
    files = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(TEMPLATES)], "id int, text string").selectExpr("id", "text", "concat('f', id) path")
    assert [r.licence for r in scan_licences(files, ["id"]).orderBy("id").collect()] == [name for name, _ in TEMPLATES]


#: Notices in the forms that real files have.
NOTICES = [
    ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
    ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0\nimport os"),
    ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
    ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0"),
    (
        "GPL-2.0",
        "/*\n * A tool.\n *\n * This program is free software; you can redistribute it and/or\n * modify it under the terms of the GNU General Public License\n"
        " * as published by the Free Software Foundation; either version 2\n * of the License, or (at your option) any later version.\n */\nint main() { return 0; }",
    ),
    ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone is permitted to copy"),
    ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n"),
    (
        "MPL-2.0",
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "# file, You can obtain one at https://mozilla.org/MPL/2.0/.\nimport os\nprint(os.name)",
    ),
    (None, "The licence of the driver had expired.\nCopyright 2020 A. Person"),
]


def test_real_notices(spark):
    files = spark.createDataFrame([(i, text, f"{i}/x") for i, (_, text) in enumerate(NOTICES)], "id int, text string, path string")
    assert [r.licence for r in scan_licences(files, ["id"]).orderBy("id").collect()] == [name for name, _ in NOTICES]


def test_whole_texts_of_close_licences(spark):
    texts = [(name, text) for name, text in TEMPLATES if len(text) > 600]
    wrapped = [(i, "Copyright (c) 2020, A. Person\n\n" + text.replace(". ", ".\n\n").replace("copyright holder", "Example Company"), f"{i}/LICENSE") for i, (_, text) in enumerate(texts)]
    found = scan_licences(spark.createDataFrame(wrapped, "id int, text string, path string"), ["id"]).orderBy("id").collect()
    assert [r.licence for r in found] == [name for name, _ in texts]


@pytest.mark.parametrize("ruler", ["#", "--", "1.1", "/*", ";", " OR MIT"])
def test_endless_rulers_stop_no_task(spark, ruler):
    text = f"SPDX-License-Identifier: MIT\n// MIT License\n{ruler * 300_000}\nSPDX-License-Identifier: MIT{ruler * 300_000}\n"
    files = spark.createDataFrame([("a/x.py", text)], "path string, text string")
    assert scan_licences(files, ["path"]).first().licence is not None
