"""Document operators against brute force, on small rows made up here: nulls, blanks, copies and clashing columns."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from medmatch.llm import language_id, mixing, quality_rules, sharding, simhash_dedup, toxicity, url_filters
from medmatch.llm.corpus import words_of

SCHEMA = "doc_id long, text string, source string, score string, component_id string"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(3, 200))) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " tail", None, "", "  \t\n", "one", "a b " * 5000, "é ü x\nLine two.\nLine two."]
    rows = [(i, t, ("x", "y", None)[i % 3], "s", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA).cache()


def rows_of(frame, *columns):
    return [tuple(r) for r in frame.select(*columns).collect()]


def test_expected_pairs_are_near_the_counted_ones(spark):
    rng = np.random.default_rng(5)
    often = rng.uniform(0.05, 0.95, 64)  # how often each bit is set
    bits = rng.random((1500, 64)) < often
    prints = np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    rows, agreement = simhash_dedup.bit_agreement(spark.createDataFrame([(int(x),) for x in prints], "fingerprint long"))
    assert rows == 1500 and np.allclose(agreement[-1, :64], 2 * bits.sum(axis=0) - 1500)
    chosen = list(range(0, 64, 5))
    apart = (bits[:, None, chosen] != bits[None, :, chosen]).sum(axis=2)[np.triu_indices(1500, 1)]
    likely = simhash_dedup.expected_pairs(rows, agreement, chosen, 3)
    assert np.allclose(likely[1:], [(apart <= t).sum() for t in (1, 2, 3)], rtol=0.1)


def test_hits_inside_exceptions_are_left_out():
    rng = random.Random(11)
    for _ in range(200):
        hits = {rng.randrange(60): 1.0 for _ in range(12)}
        spans = [(a, a + rng.randrange(9)) for a in rng.choices(range(60), k=rng.randrange(6))]
        assert toxicity.outside(hits, spans) == {k: w for k, w in hits.items() if not any(a <= k <= b for a, b in spans)}


def test_repeated_words_match_a_plain_count(documents):
    hashed = (documents.select("text", words_of(F.col("text")).alias("w")).withColumn("h", quality_rules.window_hashes(F.col("w")))
              .withColumn("o", quality_rules.sorted_windows(F.col("h"))))
    for text, found in rows_of(hashed.withColumn("n", quality_rules.repeated_words(F.col("h"), F.col("o"))), "text", "n"):
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        assert found == len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})


def test_lines_fail_by_punctuation_navigation_and_notice(spark):
    lines = {"This is a whole sentence.": True, "no end mark here": False, "Home | About | Contact | Help.": False,
             "All rights reserved.": False, "buy%%% now$$$ cheap### best&&& deal***.": False, "": True}
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    assert dict(rows_of(frame.withColumn("ok", quality_rules.line_passes(F.col("line"))), "line", "ok")) == lines


def test_sentences_of_all_scripts_pass(spark):
    lines = ["She baked a cookie for every child in the village that day.", "वह कल सुबह अपने गाँव वापस चला गया।", "هل وصلت الرسالة إلى المدينة؟",
             "他昨天回到了村里。", "እሱ ወደ ቤት ሄደ።"]
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    assert all(ok for ok, in rows_of(frame.select(quality_rules.line_passes(F.col("line")).alias("ok")), "ok"))


def test_lines_that_recur_over_many_documents_are_boilerplate(spark):
    stock, told = "Read more stories like this one.", "The storm came early that year."
    texts = [f"Report number {i} begins here.\nIt ends with case {i}.\n{'  '.join(stock.split())}" for i in range(30)]
    texts += [f"One story.\n{told}\nCopy {i} ends." for i in range(30)]  # copies: the line always follows the same one
    texts += ["\n".join(f"Question {i}?\nYes, it does." for i in range(50)), None, "", stock]
    frame = spark.createDataFrame([(x,) for x in texts], "text string")
    recurring = quality_rules.recurring_lines(frame)
    found = frame.select("text", quality_rules.clean_lines(F.col("text"), recurring).alias("clean"))
    for text, clean in rows_of(found, "text", "clean"):
        assert clean == (text and "\n".join(x for x in text.split("\n") if " ".join(x.split()) != stock))
    assert len(recurring) == 1
    assert quality_rules.recurring_lines(frame.limit(0)) == []


def test_white_space_does_not_change_how_a_line_is_judged(spark):
    lines = {"This is a whole sentence." + " " * 30: True, " " * 24 + "Home | About | Contact | Help.": False,
             " " * 40 + "All rights reserved.": False, "All   rights" + " " * 40 + "reserved.": False}
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    assert dict(rows_of(frame.withColumn("ok", quality_rules.line_passes(F.col("line"))), "line", "ok")) == lines


def test_shards_are_even_gapless_and_move_little(documents):
    rows = documents.select("doc_id", F.lit(1).alias("shard_like"))
    found = rows_of(sharding.assign_shards(rows, "doc_id", 7), "shard", "slot")
    counts = Counter(s for s, _ in found)
    assert len(found) == rows.count() and max(counts.values()) - min(counts.values()) <= 1
    assert set(found) == {(s, k) for s, n in counts.items() for k in range(n)}
    assert sharding.assign_shards(rows.limit(0), "doc_id", 7).count() == 0


def test_loose_shards_keep_most_keys_when_one_is_added(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    before = dict(rows_of(sharding.assign_shards(rows, "doc_id", 10, slack=0.25), "doc_id", "shard"))
    after = dict(rows_of(sharding.assign_shards(rows, "doc_id", 11, slack=0.25), "doc_id", "shard"))
    assert max(Counter(before.values()).values()) <= 500
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    return value - (1 << 64) if value >> 63 else value


def test_near_duplicates_match_brute_force(documents):
    found = rows_of(simhash_dedup.near_duplicates(documents), "doc_id", "fingerprint", "component_id")
    texts = dict(rows_of(documents, "doc_id", "text"))
    prints = {k: brute_fingerprint(t) for k, t in texts.items()}
    smallest = {k: k for k in prints}
    for _ in prints:
        smallest = {k: min(smallest[j] for j in prints if bin((prints[k] ^ prints[j]) & (1 << 64) - 1).count("1") <= 2)
                    for k in prints}
    assert len(found) == documents.count()
    assert all(f == prints[k] and c == smallest[k] for k, f, c in found)
    kept = rows_of(simhash_dedup.first_of_each_group(documents), "doc_id", "component_id")
    assert sorted(kept) == sorted((k, "c") for k in set(smallest.values()))


def test_different_texts_under_one_key_or_none_all_stay(spark):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(12)]
    rows = [(None if i % 2 else 7, t) for i, t in enumerate(texts)] + [(9, texts[0]), (3, texts[1]), (None, texts[2])]
    kept = rows_of(simhash_dedup.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")), "doc_id", "text")
    assert sorted(kept, key=str) == sorted([(3, texts[1]), *[r for r in rows[:12] if r[1] != texts[1]]], key=str)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_crowded_links_connect_the_same_fingerprints(spark, monkeypatch, distance):
    rng = random.Random(distance)
    values = {0} | {sum(1 << b for b in rng.sample(range(40), rng.randint(1, 3))) for _ in range(60)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    monkeypatch.setattr(simhash_dedup, "BUSY", 1)
    found = dict(rows_of(simhash_dedup.connected_components(simhash_dedup.near_links(frame, distance)), "node", "component"))
    smallest = {v: v for v in values}
    for _ in values:
        smallest = {v: min(smallest[w] for w in values if bin(v ^ w).count("1") <= distance) for v in values}
    assert {v: found.get(v, v) for v in values} == smallest


def test_mix_meets_targets_and_text_matches_report(documents):
    report = rows_of(mixing.mix_report(documents), "source", "size", "source_size", "target", "taken")
    taken = Counter()
    for source, size, source_size, target, n in report:
        assert 0 <= n <= 3 * size and target <= 3 * source_size
        taken[source, target] += n
    assert sum(t for _, t in taken) == pytest.approx(sum(r[1] for r in report))
    assert all(abs(n - target) <= 2 * mixing.BLOCK_WORDS for (_, target), n in taken.items())
    mixed = Counter()
    for source, text in rows_of(mixing.mix_documents(documents), "source", "text"):
        mixed[source] += len(text.encode().split())
    assert mixed == {s: n for (s, _), n in taken.items()}


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets_of([10, 90], [5, 1]) == [30.0, 70.0]
    assert mixing.targets_of([0, 0], [1, 1]) == [0.0, 0.0]


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["schu", "ert", "ung"]}
    rows = [(i, lang, " ".join("".join(rng.choices(parts, k=3)) for _ in range(30)))
            for i in range(20) for lang, parts in sounds.items()]
    labelled = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    profiles = language_id.language_profiles(labelled.where("doc_id < 10"))
    assert all(a == b for a, b in rows_of(language_id.identify(labelled, profiles), "lang", "lang_pred"))
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 !", 3)], "text string, score int")
    assert rows_of(language_id.identify(odd, profiles), "lang_pred", "score") == [("und", 0.0)] * 3
    assert rows_of(language_id.identify(odd, {}), "lang_pred") == [("und",)] * 3


def test_toxic_terms_match_disguised_but_not_inside_exceptions(spark):
    # Insults made up for the test.
    lexicon = toxicity.Lexicon({"zlurp": 1.0, "vrogg*": 1.0}, frozenset({"zlurp fish"}), (-4.0, 2.0))
    texts = {"you zlurp": 1, "you ZLURP!": 1, "a vr0ggish thing": 1, "zlur\u0440": 1, "vrogg": 0, "a zlurp fish": 0,
             "zlurping": 0, "": 0, None: 0, "calm words": 0}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert dict(rows_of(toxicity.score_toxicity(frame, lexicon), "text", "predicted")) == texts


def test_lexicon_is_learned_from_labels(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = [(" ".join(rng.choices(words, k=40) + (["zlurp"] if i % 4 == 0 else []) + rng.choices(words, k=5)), int(i % 4 == 0))
            for i in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "zlurp" in lexicon.weights
    fresh = spark.createDataFrame([("abcde zlurp habcd",), ("abcde habcd",)], "text string")
    assert rows_of(toxicity.score_toxicity(fresh, lexicon), "predicted") == [(1,), (0,)]


def test_captures_meet_the_lists_of_their_day(spark):
    entries = spark.createDataFrame([
        ("spam", "domain", "bad.org", "2024-01-10", "add"), ("spam", "domain", "bad.org", "2024-03-01", "remove"),
        ("spam", "domain", "bad.org", "2024-06-01", "add"), ("own", "url", "http://ok.org/x", "2024-01-01", "add"),
        ("own", "host", "ok.org", "2024-01-01", "remove"), (None, "host", "ok.org", "2024-01-01", "add")],
        "list string, kind string, value string, day string, action string").withColumn("day", F.to_date("day"))
    captures = spark.createDataFrame([
        (1, "http://a.BAD.org/p", "2024-01-09"), (2, "http://a.BAD.org/p", "2024-01-10"), (3, "http://bad.org", "2024-02-29"),
        (4, "http://bad.org", "2024-03-01"), (5, "http://bad.org", "2030-01-01"), (6, "http://notbad.org", "2024-02-01"),
        (7, "http://ok.org/x", "2024-02-01"), (8, None, "2024-02-01"), (9, "http://bad.org", None), (2, "http://a.BAD.org/p", "2024-01-10")],
        "key int, url string, fetched string")
    found = rows_of(url_filters.judge_captures(captures, entries), "key", "lists", "kept")
    held = {2: ["spam"], 3: ["spam"], 5: ["spam"], 7: ["own"]}
    assert len(found) == 10 and all(lists == held.get(k, []) and kept == (k not in held) for k, lists, kept in found)


def test_captures_match_a_replay_of_the_lists(spark):
    rng, start = random.Random(3), date(2024, 1, 1)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "d.net", "xa.org"]
    urls = [f"http://{host}/{page}" for host in hosts for page in "pq"]
    values = {"domain": hosts, "host": hosts, "url": urls}
    entries = []
    for _ in range(40):
        kind = rng.choice(list(values))
        entries.append((rng.choice(["spam", "own"]), kind, rng.choice(values[kind]), start + timedelta(rng.randint(0, 200)),
                        rng.choice(["add", "remove"])))
    captures = [(rng.choice(urls), start + timedelta(rng.randint(-5, 220))) for _ in range(300)]

    def lists_on(url, day):
        host, state = url.split("/")[2], {}
        for name, kind, value, changed, action in sorted(entries, key=lambda e: (e[3], e[4] == "add")):
            if changed <= day and (value == url if kind == "url" else value == host or kind == "domain" and host.endswith("." + value)):
                state[name, kind, value] = action == "add"
        return sorted({key[0] for key, listed in state.items() if listed})

    found = url_filters.judge_captures(
        spark.createDataFrame(captures, "url string, fetched date"),
        spark.createDataFrame(entries, "list string, kind string, value string, day date, action string"))
    expected = [(url, day, lists_on(url, day)) for url, day in captures]
    assert 50 < sum(not lists for *_, lists in expected) < 250
    assert sorted(rows_of(found, "url", "fetched", "lists", "kept")) == sorted((*row, not row[2]) for row in expected)
