"""Corpus operators against plain Python versions, on rows made up for these tests."""

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import (chats, jaccard, language_model, leaks, mixing, passages, privacy, quality, secrets,
                           sharding)
from starweave.llm.statistics import text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, word string, shard string"


def made_up_texts(seed=1, count=60):
    """Random words with copies, near copies, shared passages and odd texts."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([5, 60, 120, 300]))) for _ in range(count)]
    shared = " ".join(draw.choices(vocabulary, k=70))
    for i in range(0, count, 6):
        texts[i] = texts[i] + "\n" + shared
    for i in range(1, count - 1, 9):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts += [texts[i], " ".join(words), texts[i].upper()]
    return texts + [None, "", "one", "two words", " \t\n", "é ü x", "a " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with two columns whose names operators use themselves."""
    rows = [(i, text, "x", None) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(4).checkpoint()


def texts_of(frame):
    return {r.doc_id: (r.text or "") for r in frame.select("doc_id", "text").collect()}


@pytest.mark.parametrize("block_bytes, direct", [(passages.BLOCK_BYTES, 4096), (4000, 4096), (4000, 3)])
def test_repeated_passages_match_a_plain_version(docs, monkeypatch, block_bytes, direct):
    """In one block, in many, and with windows that travel in two steps."""
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(passages, "DIRECT_RANGES", direct)
    texts = {i: text.encode().split() for i, text in texts_of(docs).items()}
    first = {}
    for i in sorted(texts):
        for s in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][s:s + 50]), i)
    for row in passages.remove_repeated_passages(docs).collect():
        words = texts[row.doc_id]
        gone = set()
        for s in range(len(words) - 49):
            if first[tuple(words[s:s + 50])] < row.doc_id:
                gone |= set(range(s, s + 50))
        assert row.kept_text == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert sum(s.end - s.start for s in row.removed) == len(gone)


def test_rows_without_an_id_spread_over_blocks_and_count_as_last(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(passages, "DIRECT_RANGES", 2)
    shared = " ".join(f"w{i}" for i in range(60))
    rows = [(None, f"{shared} n{i}") for i in range(20)] + [(-5, f"a {shared}"), (-5, f"b {shared}"), (7, shared)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(-5, 0)] * 2 + [(0, 60)] * 20 + [(7, 60)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 90), (3, 60)])
def test_components_match_all_pairs(docs, words, percent):
    sets = {}
    for i, text in texts_of(docs).items():
        own = text.encode().lower().split()
        sets[i] = {tuple(own[k:k + words]) for k in range(len(own) - words + 1)} or ({tuple(own)} if own else set())
    label = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_large_groups_compare_like_small_ones():
    import numpy as np
    draw = np.random.default_rng(5)
    base = np.arange(400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([draw.choice(base, 360, replace=False), [np.uint64(1000 + i)]])) for i in range(150)]
    labels = jaccard.linked(sets, 82)
    for i, j in itertools.combinations(range(0, 150, 7), 2):
        shared = len(np.intersect1d(sets[i], sets[j]))
        if 100 * shared >= 82 * (len(sets[i]) + len(sets[j]) - shared):
            assert labels[i] == labels[j]


def test_copies_with_a_tenth_of_their_shingles_changed_are_near_duplicates(spark):
    draw = random.Random(8)
    words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    edited = ["changed" if i % 50 == 25 else word for i, word in enumerate(words)]
    other = [f"w{draw.randrange(10**6)}" for _ in range(400)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((words, edited, other))], "doc_id long, text string")
    assert {r.doc_id for r in jaccard.keep_representatives(frame).collect()} == {0, 2}


def test_leaks_are_found_in_spite_of_edits(spark):
    draw = random.Random(2)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [" ".join(draw.choices(vocabulary, k=draw.randint(12, 50))) for _ in range(40)]
    rows, planted = [], set()
    for i in range(200):
        words = draw.choices(vocabulary, k=200)
        if i % 2:
            own = items[i % 40].split()
            for _ in range(len(own) // 20):
                own[draw.randrange(len(own))] = "edited"
            words[90:90] = own
            planted.add((i, i % 40))
        rows.append((i, " ".join(words)))
    frame = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    table = spark.createDataFrame([*enumerate(items), (77, "too short"), (78, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(frame, table).collect()}
    assert found <= planted and len(found) >= 0.95 * len(planted)
    clean = {r.doc_id for r in leaks.without_leaks(frame, table).collect()}
    assert clean == {r[0] for r in rows} - {d for d, _ in found} | {900, 901}


def test_every_item_is_found_with_a_fifth_of_its_words_edited(spark):
    draw = random.Random(9)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [" ".join(draw.choices(vocabulary, k=2 + i % 60)) for i in range(240)]
    rows = []
    for i, item in enumerate(items):
        own, words = item.split(), draw.choices(vocabulary, k=100)
        for place in draw.sample(range(len(own)), len(own) // 5):
            own[place] = draw.choice(["edited", ""])
        rows.append((i, " ".join([*words[:50], *own, *words[50:]])))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(frame, table).collect()}
    missed = [i for i in range(240) if (i, i) not in found]
    assert missed == [] and all(abs(r.near_word - 50) <= 12 for (d, i), r in found.items() if d == i)


def test_language_model_beats_word_frequencies_on_held_out_text(spark):
    draw = random.Random(3)
    languages = [[f"{a}{i}{e}" for i in range(200)] for a, e in (("a", "ing"), ("b", "ung"))]
    rows = [(i, " ".join(draw.choices(languages[i % 2], k=80))) for i in range(300)] + [(300, None), (301, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = F.col("doc_id") % 5 == 0
    scores = language_model.score_documents(frame, frame.where(~held_out), classes=8).collect()
    counts = collections.Counter(t for i, text in rows if i % 5 for t in [*(text or "").split(), None])
    total = sum(counts.values())
    for row in scores:
        tokens = [*(dict(rows)[row.doc_id] or "").split(), None]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert row.base_score == pytest.approx(base) and row.n_tokens == len(tokens) and row.train_tokens == total
    unseen = [r for r in scores if r.doc_id % 5 == 0 and r.n_tokens > 1]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_statistics_match_a_plain_version(docs):
    for row in docs.select("doc_id", "text", text_statistics(F.col("text"), ["w1"]).alias("s")).collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert (row.s.n_words, row.s.word_chars, row.s.n_dup_lines, row.s.n_repeat_words, row.s.n_flagged) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), int("w1" in words) + int("W1" in words))


def labelled(spark, count=400):
    draw = random.Random(4)
    texts, labels = [], []
    for i in range(count):
        words = [f"{draw.choice('abcdefgh')}{draw.randrange(900)}" for _ in range(80)]
        bad, toxic = i % 4 == 0, i % 10 == 1
        texts.append((i, " ".join(w + "###" if bad else w for w in words) + (" insult1" * 2 if toxic else "")))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame([*texts, (count, None)], "doc_id long, text string"),
            spark.createDataFrame([*labels, (None, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int"), labels)


def test_rules_reject_what_labels_reject(spark):
    frame, labels, truth = labelled(spark)
    kept = {r.doc_id for r in quality.keep_accepted(frame, labels).collect()}
    assert kept == {i for i, good, toxic in truth if good and not toxic}


def test_without_labels_there_are_no_rules(spark):
    frame, labels, _ = labelled(spark, 20)
    assert quality.learn_rules(frame, labels.limit(0)).rules == []


def test_mixture_drops_unwanted_domains_and_keeps_good_text(spark):
    frame, labels, truth = labelled(spark)
    mixed = collections.Counter(r.doc_id for r in mixing.mix_documents(frame, labels).collect())
    good = {i for i, fine, toxic in truth if fine and not toxic}
    assert len(good & set(mixed)) >= 0.97 * len(good)
    assert sum(mixed[i] for i in mixed if i not in good) <= 0.3 * (len(truth) - len(good))


def test_clean_text_stays_however_little_unwanted_text_there_is(spark):
    for noise in (0.002, 0.3):  # the share of other domains that labels give to clean text
        rows = [([1 - noise, noise / 2, noise / 2], 9900, "clean"), ([0.0, 0.0, 1.0], 100, "toxic")]
        found = spark.createDataFrame(rows, "domains array<double>, n_words int, name string")
        rates = {r.name: r.rate for r in mixing.with_rates(found).collect()}
        assert 0.95 <= rates["clean"] <= 1.05 and rates["toxic"] <= 1.05


def test_small_probabilities_count_in_full(spark):
    rows = [([0.98, 0.02, 0.0], 5000), ([0.976, 0.024, 0.0], 5000), ([0.2, 0.8, 0.0], 500)]
    found = spark.createDataFrame(rows, "domains array<double>, n_words int")
    rates = mixing.with_rates(found, {"good": 0.97, "poor": 0.03, "toxic": 0.0}, "good").collect()
    used = [sum(r.rate * r.n_words * r.domains[k] for r in rates) for k in range(2)]
    good = sum(words * shares[0] for shares, words in rows)
    assert used[0] == pytest.approx(good, rel=0.02) and used[1] == pytest.approx(good * 3 / 97, rel=0.05)


def test_shards_are_gapless_and_even_whatever_the_partitions(docs):
    def placed(frame):
        return sorted((r.doc_id, r.shard, r.slot) for r in sharding.shuffle_shards(frame, bucket_bytes=20_000).collect())
    got = placed(docs)
    assert [r[0] for r in got] == sorted(texts_of(docs))
    slots = collections.defaultdict(list)
    for _, shard, slot in got:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert got == placed(docs.repartition(9))


def test_snapshots_of_longer_conversations_are_dropped(spark):
    # Made-up chats: 1 and 2 are snapshots of 3, 5 equals 4, and 6 starts like 3 but goes on differently.
    chat = ["hello", "hi", "bye", "see you"]
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", chat[t]) for c, n in ((1, 1), (2, 3), (3, 4)) for t in range(n)]
    turns += [(c, 0, None, None) for c in (4, 5)] + [(6, 0, "user", "hello"), (6, 1, "assistant", "no")] + turns[:2]
    turns.append((None, 0, "user", "lost"))
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.text for r in chats.format_chats(frame).collect()}
    assert set(got) == {3, 4, 6}
    assert got[4] == "<|unknown|>\n<|end|>\n" and got[6] == "<|user|>\nhello<|end|>\n<|assistant|>\nno<|end|>\n"


def test_personal_data_and_the_words_that_reveal_it(spark):
    # Made-up people; "Zorblat" stands beside one address only, "write" beside many.
    rows = [(i, f"Text {i}: Dr Zorblat write to zed@mail.example or not") for i in range(4)]
    rows += [(10 + i, f"please write to p{i}@mail.example, card 4111 1111 1111 1111, +1 (212) 555-0100 or 10.0.0.{i}") for i in range(40)]
    rows += [(90, "a" * 50_000), (91, None), (92, "9" * 5000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.personal for r in privacy.find_personal_data(frame).collect()}
    text = dict(rows)
    assert "Zorblat" in [text[0][s.start:s.end] for s in found[0] if s.kind == "term"]
    shapes = [s for s in found[12] if s.kind != "term"]
    assert [s.kind for s in shapes] == ["email", "ip", "card", "phone"]
    assert found[90] == found[91] == found[92] == []
    clean = spark.createDataFrame([(text[12], shapes)], "text string, s array<struct<kind:string,start:long,end:long>>")
    assert clean.select(privacy.generalised(F.col("text"), F.col("s"))).first()[0] == (
        "please write to [EMAIL], card [CARD], [PHONE] or [IP]")


def test_a_name_beside_one_address_is_found_wherever_it_occurs(spark):
    # Made-up people.
    rows = [(0, "ask Zorblat at zed@mail.example today"), (1, "today we met ZORBLAT and you"), (2, "ask at today we met and you " * 9000)]
    frame = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    found = [(r.doc_id, [tuple(s) for s in r.personal]) for r in privacy.find_personal_data(frame).collect()]
    assert sorted(found) == 2 * [(0, [("email", 15, 31), ("term", 4, 11)])] + [(1, [("term", 13, 20)]), (2, [])]


def test_secrets_of_known_shape_and_random_strings(spark):
    # Made-up credentials.
    key, digest = "xQ7vT2pLz9RkW4mB8cJf6HnD", hashlib.md5(b"x").hexdigest()
    rows = [(0, f"é password: hunter2hunter2 AKIAABCDEFGHIJKL {digest}"), (1, f"see {key} now"),
            (2, "internationalisation_of_everything2 is a name"), (3, None), (4, "TOKEN=short"), (5, digest.upper())]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == [("assign", 2, 26), ("access", 27, 43), ("hex", 44, 76)]
    assert found[1] == [("random", 4, 4 + len(key))]
    assert found[2] == found[3] == found[4] == found[5] == []


def test_random_strings_may_begin_with_a_digit(spark):
    # Made-up credentials.
    keys = ["9xQ7vT2pLz9RkW4mB8cJf6HnD", "+47xQ7vT2pLz9RkW4mB8cJf6HnD"]
    rows = [*enumerate(f"see {key} now" for key in keys), (2, "1234567890" * 3)]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: [("random", 4, 4 + len(keys[0]))], 1: [("random", 4, 4 + len(keys[1]))], 2: []}


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for frame in (passages.remove_repeated_passages(none), jaccard.similar_documents(none), secrets.find_secrets(none),
                  leaks.find_leaks(none, items), sharding.shuffle_shards(none), privacy.find_personal_data(none),
                  language_model.score_documents(none, none)):
        assert frame.count() == 0


def test_words_used_mostly_elsewhere_reveal_nothing_however_large_the_corpus(spark):
    # Made-up people; "quorn" lies beside an address once in four uses, "zorblat" always.
    rows = [(0, "quorn and zorblat at zed@mail.example today"), (1, "quorn here"), (2, "quorn there"), (3, "a quorn")]
    fill = spark.range(10, 110).select("id", F.expr("repeat('and at today we met here there ', 8000)"))
    frame = spark.createDataFrame(rows, "doc_id long, text string").union(fill)
    marked = {r.doc_id: [s.start for s in r.personal if s.kind == "term"] for r in privacy.find_personal_data(frame).collect()}
    assert marked[0] == [10] and not any(marked[i] for i in marked if i)


def test_revealing_words_are_found_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(privacy, "BLOCK_WORDS", 1)
    # Made-up people.
    rows = [(0, "Xav Ypsil a@b.example"), (1, "Xav Ypsil a@b.example"), (2, "we know Xav, not Ypsil"), (None, None)]
    found = {r.doc_id: [tuple(s) for s in r.personal] for r in privacy.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2] == [("term", 8, 11), ("term", 17, 22)] and found[None] == []
    assert found[0] == [("email", 10, 21), ("term", 0, 3), ("term", 4, 9)]


def test_crowded_groups_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CROWD", 8)
    rows = spark.range(60).selectExpr("id % 2 * 7 AS meeting", "id AS name").where("meeting = 0 OR name < 9")
    dealt = collections.defaultdict(set)
    for r in jaccard._dealt_by_blocks(rows, "meeting", "name").collect():
        dealt[r.meeting].add(r.name)
    together = {pair for own in dealt.values() for pair in itertools.combinations(sorted(own), 2)}
    want = {pair for own in (range(0, 60, 2), range(1, 9, 2)) for pair in itertools.combinations(own, 2)}
    assert together == want and max(map(len, dealt.values())) <= 20


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    # Two topics whose words look alike; most words are too rare to be exchanged in rounds.
    monkeypatch.setattr(language_model, "SYMBOLS", 200)
    monkeypatch.setattr(language_model, "FREQUENT", 1000)
    draw = random.Random(12)
    names = draw.sample(range(10**6), 1620)
    topics = [[str(n) for n in names[k::2]] for k in range(2)]
    rows = [(i, " ".join(draw.choice(topics[i % 2][:10] if draw.random() < 0.4 else topics[i % 2][10:]) for _ in range(60)))
            for i in range(900)]
    frame = spark.createDataFrame([*rows, rows[5], (None, "a"), (None, None)], "doc_id long, text string").repartition(4)
    scores = language_model.score_documents(frame, frame.where("doc_id % 5 > 0"), classes=4).collect()
    unseen = [r for r in scores if r.doc_id is not None and r.doc_id % 5 == 0]
    assert len(scores) == 903 and sum(r.doc_id == 5 for r in scores) == 2
    # Knowing the topic is worth most of a factor of two for each word.
    assert sum(r.score - r.base_score for r in unseen) > 0.8 * math.log10(2) * 60 * len(unseen)
    untaught = language_model.score_documents(frame, frame.limit(0), classes=4).collect()
    assert all(r.n_known == 0 and r.score is not None for r in untaught) and len(untaught) == 903


def test_probabilities_of_all_words_add_up_to_one(spark):
    draw = random.Random(13)
    frame = spark.createDataFrame([(i, " ".join(draw.choices("abcdefgh", k=9))) for i in range(50)], "doc_id long, text string")
    one = spark.createDataFrame([(i, text) for i, text in enumerate([*"abcdefgh", "new", ""])], frame.schema)
    scores = {r.doc_id: r for r in language_model.score_documents(one, frame, classes=3).collect()}
    # After each first word stands an end, so only the sum over texts of one word and an end is known to be below one.
    assert 0 < sum(10 ** r.score for r in scores.values()) <= 1


def test_three_sources_meet_their_weights(spark):
    draw, rows, labels = random.Random(14), [], []
    styles = {"news": str, "code": lambda w: w + "##", "shouts": lambda w: w.upper() + "!"}
    for i in range(900):
        source = draw.choices([*styles, None], [6, 3, 1, 0.2])[0]
        plain = draw.random() < 0.1  # some documents of every source look like news
        words = [f"{draw.choice('abcdefgh')}{draw.randrange(900)}" for _ in range(draw.randint(20, 90))]
        rows.append((i, " ".join(words if plain or not source else map(styles[source], words))))
        labels.append((i if i else None, source))
    docs = spark.createDataFrame([*rows, (None, None), (3, "")], "doc_id long, text string").checkpoint()
    table = spark.createDataFrame([*labels, labels[7], (8, "other")], "doc_id long, source string")
    targets = {"news": 0.2, "code": 0.5, "shouts": 0.3}
    found = mixing.with_domains(docs, table, domains=tuple(targets), domain_col="source").checkpoint()
    rated = mixing.with_rates(found, targets).collect()
    total = sum(r.n_words for r in rated)
    for k, share in enumerate(targets.values()):
        words = sum(r.rate * r.n_words * r.domains[k] for r in rated)
        assert words == pytest.approx(share * total, rel=0.02) == rated[0].expected_words[k]
        assert rated[0].target_words[k] == pytest.approx(share * total)
    assert mixing.mix_documents(docs, table, targets, "source").columns == docs.columns


def test_a_target_that_clean_text_exceeds_is_reported_and_not_moved(spark):
    rows = [([0.7, 0.15, 0.15], 9900, "clean"), ([0.0, 0.0, 1.0], 100, "toxic")]
    rated = {r.name: r for r in mixing.with_rates(spark.createDataFrame(rows, "domains array<double>, n_words int, name string")).collect()}
    assert rated["clean"].rate >= 1 and rated["toxic"].rate < 0.1
    assert rated["clean"].expected_words[1] > 10 * rated["clean"].target_words[1]


def test_a_row_that_makes_up_a_third_of_all_is_scattered(spark):
    rows = spark.range(600).selectExpr("if(id % 3 = 0, null, id) AS doc_id", "if(id % 3 = 0, 'copy', concat('text ', id)) AS text")
    placed = sharding.shuffle_shards(rows, bucket_bytes=3000).collect()
    copies = collections.Counter(r.shard for r in placed if r.text == "copy")
    assert len(placed) == 600 and copies.total() == 200 and set(copies) == set(range(8)) and max(copies.values()) <= 50
    assert [tuple(r) for r in sharding.shuffle_shards(rows.repartition(7), bucket_bytes=3000).orderBy("shard", "slot").collect()] == sorted(
        map(tuple, placed), key=lambda r: r[-2:])


def test_large_unrelated_sets_are_told_apart_by_their_bucket_counts():
    draw = np.random.default_rng(5)
    sets = [draw.integers(0, 1 << 64, size, dtype=np.uint64) for size in (8000, 8300, 12000, 16000, 16500)]
    near = np.concatenate([sets[1][:8000], sets[0][:300]])
    sizes = np.array([len(s) for s in [*sets, near]])
    counts = jaccard.same_buckets([jaccard.bucket_counts(s).tobytes() for s in [*sets, near]])
    assert jaccard.near_pairs(sizes, counts, 80) == [(1, 5)]
