"""License search against a plain version that compares every block, on texts made up for these tests."""

import random
import re

from starweave.llm.licenses import NOTICES, PHRASES, Template, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text, templates, percent):
    """All places of phrases, and all blocks with enough of another template's words."""
    words, found = WORD.findall((text or "").translate(LOWER)), set()
    for template in templates:
        sought = template.text.split()
        if not sought:
            continue
        if template.phrase:
            found |= {(i, template.label, 1.0) for i in range(len(words)) if words[i:i + len(sought)] == sought}
            continue
        stride = 1 << (len(sought) - 1).bit_length()
        for start in range(0, len(words), stride):
            share = len(set(sought) & set(words[start:start + 2 * stride])) / len(set(sought))
            if 100 * share >= percent - 1e-9:
                found.add((start, template.label, share))
    return len(words), sorted(found)


def test_all_blocks_are_found(spark):
    draw = random.Random(4)
    templates = (Template("one", "a b c d e f g h i j"), Template("two", "c d"), Template("three", "a b", True),
                 Template("four", "a a b c a d"), Template("none", ""))
    texts = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(0, 90))) for _ in range(150)]
    texts += [None, "", "...", "A, B!", "é a.b", "a b " * 4000, texts[0], texts[0]]
    rows = [(i if i != 5 else None, text, 7, None) for i, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, n_words int, found string").repartition(5)
    for percent in (60, 80, 100):
        got = sorted((r.doc_id or -1, r.n_words, [tuple(f) for f in r.found]) for r in find_licenses(frame, templates, percent).collect())
        want = sorted((i or -1, *plain(text, templates, percent)) for i, text, _, _ in [*rows, rows[3]])
        assert got == want


def test_notices_are_found_in_spite_of_changed_words(spark):
    notices = {t.label: t.text for t in NOTICES if not t.phrase}
    draw, rows = random.Random(3), []
    for label, text in notices.items():
        words = text.split()
        words[len(words) // 2] = "changed"
        around = [f"w{draw.randrange(9999)}" for _ in range(200)]
        rows.append((label, " ".join([*around[:77], *words, *around[77:]]).upper()))
    found = {r.doc_id: {f.label for f in r.found} for r in find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert all(label in found[label] for label in notices)


def test_names_in_running_text(spark):
    # Made-up notices.
    rows = [(0, "Released under the MIT License."), (1, "mit der License"), (2, "Licensed under\nCC BY-NC 4.0")]
    found = {r.doc_id: [f.label for f in r.found] for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: ["mit"], 1: [], 2: ["cc-by", "cc-by-nc"]}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_licenses(empty, PHRASES).count() == 0 and find_licenses(empty.union(empty), ()).count() == 0
