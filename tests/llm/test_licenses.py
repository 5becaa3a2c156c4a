"""License scan: notices, changed passages, near misses and odd rows."""

from snapdeck.llm.licenses import PASSAGES, find_licenses

SCHEMA = "doc_id long, text string, license string"
MIT = next(t.text for t in PASSAGES if t.license == "MIT")


def scan(spark, *texts):
    rows = [(i, text, "a column of the same name") for i, text in enumerate(texts)]
    return {(r.doc_id, r.license): r for r in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_notices_are_found_at_every_offset(spark):
    texts = ["x " * n + "Released under the\n * MIT License. " + "y " * (40 - n) for n in range(40)]
    found = scan(spark, *texts)
    assert {key: row.first_word for key, row in found.items()} == {(n, "MIT"): n + 1 for n in range(40)}


def test_versions_and_variants_are_told_apart(spark):
    found = scan(spark, "GNU General Public License, version 3.", "GNU General Public License, version 2.",
                 "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Apache License, Version 1.1",
                 "The MIT campus license office is under the hill.")
    assert set(found) == {(0, "GPL-3.0"), (1, "GPL-2.0"), (2, "CC-BY-NC-4.0"), (3, "CC-BY-4.0")}


def test_a_changed_passage_counts_until_a_fifth_is_gone(spark):
    words = MIT.split()
    changed = " ".join(words[:30] + ["program"] + words[31:])
    found = scan(spark, "a b c " * 5000 + MIT, changed, " ".join(words[:40]))
    assert set(found) == {(0, "MIT"), (1, "MIT")}
    assert found[0, "MIT"].share == 1 and found[0, "MIT"].first_word == 15000
    assert 0.8 <= found[1, "MIT"].share < 1


def test_file_headers_of_the_gnu_licenses(spark):
    header = ("# under the terms of the GNU {} as published by\n# the Free Software Foundation, either version {} of "
              "the License, or\n# (at your option) any later version.\n")
    gpl2, gpl3 = header.format("General Public License", 2), header.format("General Public License", 3)
    lgpl = header.format("Lesser General Public License", "2.1")
    agpl = header.format("Affero General Public License", 3)
    assert set(scan(spark, gpl3, lgpl, gpl2 + agpl, gpl3.replace("either ", ""))) == {
        (0, "GPL-3.0"), (1, "LGPL-2.1"), (2, "GPL-2.0"), (2, "AGPL-3.0"), (3, "GPL-3.0")}


def test_a_third_clause_makes_it_the_longer_bsd_license(spark):
    two = next(t.text for t in PASSAGES if t.license == "BSD-2-Clause")
    three = two + (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission.")
    assert set(scan(spark, two, three, "Under the BSD 2-Clause License. " + three)) == {
        (0, "BSD-2-Clause"), (1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (2, "BSD-3-Clause")}


def test_odd_rows(spark):
    assert scan(spark) == {}
    assert scan(spark, None, "", "MIT", "... --- ...") == {}
    notice = "under the MIT License"
    rows = [(None, notice, None), (None, notice, None), (1, notice, None), (1, notice, None)]
    found = find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.license, r.share) for r in found) == [("1", "MIT", 1.0), ("None", "MIT", 1.0)]
