"""Licences of a made-up source tree."""

from snapline.llm.licenses import known_wordings, scan_licenses

FILES = [
    ("LICENSE", "Released under the MIT License."), ("a.py", "print(1)"), ("lib/b.py", None), ("lib/deep/c.py", ""),
    ("vendor/COPYING", "Copyright them\nLicensed under the Apache License, Version 2.0."), ("vendor/x/d.c", "int x;"),
    ("vendor/x/e.c", "/* This work is licensed under the GNU General Public License, version 3. */\nint y;"),
    ("other/LICENSE.txt", "All rights stay with us, ask before any use."), ("other/f.c", "int z;"), (None, "int q;"),
    (None, "Licensed under CC BY-NC 4.0."), ("a.py", "print(1)"), ("lib2/long.txt", "word " * 50_000),
]


def test_own_and_inherited_licences(spark):
    frame = spark.createDataFrame([(p, t, "mine", 1) for p, t in FILES], "path string, text string, license string, folder int")
    out = scan_licenses(frame).collect()
    assert len(out) == len(FILES)
    found = {r.file.path: (r.license, r.found_in) for r in out if r.file.path}
    mit, apache = ("MIT", "LICENSE"), ("Apache-2.0", "vendor/COPYING")
    assert found == {"LICENSE": mit, "a.py": mit, "lib/b.py": mit, "lib/deep/c.py": mit, "vendor/COPYING": apache, "vendor/x/d.c": apache,
                     "vendor/x/e.c": ("GPL-3.0", "vendor/x/e.c"), "other/LICENSE.txt": mit, "other/f.c": mit, "lib2/long.txt": mit}
    assert sorted((r.license or "") for r in out if r.file.path is None) == ["", "CC-BY-NC-4.0"]


def test_full_texts_and_passages(spark):
    texts = {r.license: r.wording for r in known_wordings(spark).collect() if len(r.wording) > 600}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"} <= texts.keys()
    header = "".join(f" * {line}\n" for line in texts["BSD-3-Clause"].splitlines())
    rows = [(f"{name}/LICENSE", text.replace("<copyright holders>", "A. Writer")) for name, text in texts.items()]
    rows += [("MIT/a.py", "x = 1"), ("b.c", f"/*\n{header} */\nint x;"),
             ("c.py", "# Released under the MIT License\n\nx = 1\n" + "check_license(copyright_of(path), holder, year)\n" * 20)]
    found = {r.file.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{name}/LICENSE": name for name in texts} | {"MIT/a.py": "MIT", "b.c": "BSD-3-Clause", "c.py": "MIT"}


def test_the_name_and_version_decide(spark):
    """Made-up notices that differ from a known wording in one word."""
    gnu = "This work is licensed under the GNU {} Public License, version {}."
    notices = {
        gnu.format("Affero General", 3): "AGPL-3.0", gnu.format("General", 3): "GPL-3.0", gnu.format("General", 2): "GPL-2.0",
        gnu.format("Lesser General", 2): "LGPL-2.0", gnu.format("Lesser General", "2.1"): "LGPL-2.1", gnu.format("General", 1): None,
        "Licensed under the Apache License, Version 1.1.": "Apache-1.1", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY 3.0": None,
        "Released under the Zlib License": "Zlib", "Use of this source code is governed by a proprietary license": None,
        "Use of this source code is governed by a BSD-style license": "BSD-3-Clause",
        "/* SPDX-License-Identifier: MIT */": "MIT", "# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": "GPL-2.0-only WITH Classpath-exception-2.0"}
    rows = [(f"d{i}/f.c", text) for i, text in enumerate(notices)]
    found = {r.file.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [found[path] for path, _ in rows] == list(notices.values())


def test_main_path_stays_in_the_jvm(spark):
    plan = scan_licenses(spark.range(3).selectExpr("'a/b' as path", "'MIT License' as text"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).collect() == []
