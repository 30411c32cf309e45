import pathlib

import epiframe.llm
from epiframe.llm.licence_texts import TEXTS
from epiframe.llm.licences import find_licences, known_licences
from tests.llm.made_up import ODD_TEXTS, documents


def test_finds_equivalent_texts(spark):
    mit = TEXTS["MIT"]
    varied = "Copyright (c) 2020 Some Body\nAll rights reserved.\n" + mit.replace("\n", " ").replace("sublicense", "sub-license").upper()
    texts = [*ODD_TEXTS, mit, varied, mit + " More words.", "Prose.\n released under THE mit licence\nProse.", "MIT License"]
    found = find_licences(documents(spark, texts), known_licences(spark)).orderBy("doc_id").collect()
    assert [(r["whole_text"], r["lines"]) for r in found[:len(ODD_TEXTS)]] == [([], [])] * len(ODD_TEXTS)
    assert [(r["whole_text"], r["lines"]) for r in found[len(ODD_TEXTS):]] == [
        (["MIT"], []), (["MIT"], ["MIT"]), ([], []), ([], ["MIT"]), ([], [])]


def test_finds_licence_files_as_projects_keep_them(spark):
    files = pathlib.Path(epiframe.llm.__file__).parent / "licence_files"
    apache, gpl, bsd = ((files / f"{name}.txt").read_text() for name in ("Apache-2.0", "GPL-3.0-only", "BSD-3-Clause+1"))
    texts = {
        "MIT License\n\nCopyright (c) Some Company\n" + TEXTS["MIT"]: "MIT",
        "The MIT License (MIT)\n\nCopyright (c) 2020 Some Body\n" + TEXTS["MIT"]: "MIT",
        apache.replace("[yyyy] [name of copyright owner]", "2020 Some Body"): "Apache-2.0",
        apache.split("APPENDIX")[0]: "Apache-2.0",
        gpl: "GPL-3.0-only",
        "BSD 3-Clause License\n\nCopyright (c) 2020, Some Body\nAll rights reserved.\n\n"
        + bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ").replace("the copyright holder nor", "Some Body nor"): "BSD-3-Clause",
    }
    found = find_licences(documents(spark, list(texts)), known_licences(spark)).orderBy("doc_id").collect()
    assert [r["whole_text"] for r in found] == [[name] for name in texts.values()]


def test_odd_tables(spark):
    known = spark.createDataFrame([("X", "some words"), ("Y", "Some, words!"), ("Z", None), (None, "other")], "licence string, text string")
    docs = spark.createDataFrame([(None, "some words"), (1, "some words"), (1, "some words"), (2, None)], "doc_id long, text string")
    found = find_licences(docs, known).collect()
    assert sorted((str(r["doc_id"]), r["whole_text"]) for r in found) == [
        ("1", ["X", "Y"]), ("1", ["X", "Y"]), ("2", []), ("None", ["X", "Y"])]
    assert find_licences(docs.limit(0), known).count() == 0
    assert find_licences(docs, known.limit(0)).count() == 4


def test_holders_without_a_year(spark):
    text = TEXTS["MIT"]
    holders = ["Copyright Some Body and other contributors", "Copyright (c) The Authors", "(c) 2020 Some Body", "Copyright © 2001-2004 Some Body"]
    docs = documents(spark, [f"MIT License\n\n{holder}\n\n{text}" for holder in holders] + ["\n".join(text.split())])
    assert all("MIT" in r["whole_text"] for r in find_licences(docs, known_licences(spark)).collect())
