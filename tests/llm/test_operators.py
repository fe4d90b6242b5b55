"""Corpus operators against brute force, on small invented texts."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import decontamination, fingerprints, language, near_duplicates, packing, quality
from storelens.llm import repeated_text, sharding, surrogates, url_rules
from storelens.llm.components import connected_components

DOC = "doc_id long, text string"


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    base = sentence(1, 200)
    rows = [(1, base), (2, base), (3, base.replace(base.split()[50], "changed", 1)), (4, sentence(2, 150)),
            (5, None), (6, ""), (7, " \n "), (8, "one two"), (9, "One  two"), (10, "x y " * 300),
            (11, sentence(3, 80) + " " + " ".join(base.split()[:90]) + " " + sentence(4, 30)),
            (12, "Straße, déjà vu — “ok” " * 40), (4, sentence(2, 150))]
    return spark.createDataFrame([(*r, "web") for r in rows], DOC + ", source string").repartition(3)


def empty(spark):
    return spark.createDataFrame([], DOC)


def test_shards_are_contiguous_gapless_and_even(spark, documents):
    sized = documents.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 8).withColumn("shard", F.lit(9))
    rows = sharding.assign_shards(sized, ["doc_id", "text"], "size", 3).collect()
    assert len(rows) == 13
    rows.sort(key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    target, largest = sum(r["size"] for r in rows) / 3, max(r["size"] for r in rows)
    for shard in range(3):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - target) <= largest
    assert sharding.assign_shards(empty(spark).withColumn("size", F.lit(1)), ["doc_id"], "size", 3).count() == 0


def test_fingerprints_estimate_likeness(spark):
    a, b = sentence(5, 3000).split(), sentence(6, 1000).split()
    df = spark.createDataFrame([(" ".join(a), " ".join(a[:2000] + b), None)], "a string, b string, c string")
    s = df.select(*[fingerprints.sketch(F.col(c)).alias(c) for c in "abc"])
    got = s.select(fingerprints.resemblance(F.col("a"), F.col("b")).alias("j"),
                   fingerprints.containment(F.col("a"), F.col("b")).alias("in"),
                   fingerprints.distinct_shingles(F.col("a")).alias("n"),
                   fingerprints.resemblance(F.col("c"), F.col("c")).alias("none"),
                   fingerprints.resemblance(F.col("a"), F.col("c")).alias("apart"), F.size("c").alias("c")).first()
    assert abs(got.j - 0.5) < 0.15 and abs(got["in"] - 2 / 3) < 0.2 and abs(got.n - 2996) < 900
    assert (got.none, got.apart, got.c) == (1.0, 0.0, 0)
    halves = spark.createDataFrame([(1, "a b c d e f g"), (1, "d e f g h i j")], "k int, text string") \
        .select("k", fingerprints.sketch(F.col("text")).alias("sketch"))
    whole = spark.range(1).select(fingerprints.sketch(F.lit("a b c d e f g h i j")).alias("s")).first().s
    assert set(fingerprints.merge_groups(halves, ["k"]).first().sketch) <= set(whole)


def test_suffix_order_and_repeated_bytes_match_brute_force(spark, documents):
    rng = random.Random(3)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 60))) for _ in range(200)]
    assert [texts[i] for i in repeated_text.deep_shallow_sort(texts)] == sorted(texts)
    length, rows = 60, documents.collect()
    data, seen = [(r.text or "").encode() for r in rows], {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    want = []
    for r, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        want.append((r.doc_id, int(gone.sum()), bytes(np.frombuffer(d, np.uint8)[~gone])))
    for limit in (4_000, 1):  # the second has every group counted by hash
        before, repeated_text.GROUP_LIMIT = repeated_text.GROUP_LIMIT, limit
        got = repeated_text.remove_repeated(documents, length, 24).collect()
        repeated_text.GROUP_LIMIT = before
        assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in got) == sorted(want)


@pytest.mark.parametrize("shares, most", [
    ([(90, 290), (120, 500), (272, 150), (200, 205), (30, 369), (30, 370), (5, 396), (270, 131)], 273), ([(300, 228)], 60),
    ([(left, 400) for left in range(8, 272, 8)], 60)])  # a passage that begins anywhere
def test_ranges_found_by_counting_few_strings(spark, monkeypatch, shares, most):
    """Made-up surroundings that share so many bytes before and after the start of a seed."""
    rng, length, seed, rows = random.Random(5), 400, 128, []
    passage = bytes(rng.choices(b"abcdefgh", k=900))
    for i in range(300):
        left, right = rng.choice(shares)
        before, after = (bytes(rng.choices(b"ab", k=rng.randint(0, 300))) for _ in range(2))
        before, after = before + passage[400 - left:400], passage[400:400 + right] + after
        rows.append((1, i, before[seed - length:][::-1], after[:length]))
    low, high = repeated_text.repeated_around([r[2] for r in rows], [r[3] for r in rows], length, seed)
    written, settled = [], repeated_text.settled
    monkeypatch.setattr(repeated_text, "settled", lambda df: written.append(settled(df)) or written[-1])
    examples = spark.createDataFrame(rows, "seed long, around long, before binary, after binary").repartition(3)
    got = {r.around: (r.low, r.high) for r in repeated_text.counted_ranges(examples, length, seed).collect()}
    assert got == {i: (a, b) for i, (a, b) in enumerate(zip(low.tolist(), high.tolist())) if a < b} and len(got) > 200
    # of the 273 strings around an anchor, 18 blocks are compared first and these afterwards
    assert max(df.count() for df in written if df.columns == ["seed", "around", "low", "string"]) <= most * len(rows)
    assert max(df.count() for df in written) <= 5 * len(rows)  # however many surroundings share a passage


def test_only_repeated_passages_of_400_bytes_are_removed(spark):
    """Made-up texts: each passage of 51 to 90 words stands in two of them."""
    rng, rows, want = random.Random(8), [], {}

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))

    for n in range(51, 91):
        passage = "\n" + words(n) + "\n"
        for i in (2 * n, 2 * n + 1):
            rows.append((i, f"{words(80)}{'xy'[i % 2]}{passage}{'xy'[i % 2]}{words(80)}"))
            want[i] = len(passage) if len(passage) >= 400 else 0
    rows += [(i, words(250)) for i in range(1000, 1040)]
    got = {r.doc_id: r.n_removed for r in repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: want.get(i, 0) for i, _ in rows} and 20 < sum(x > 0 for x in got.values()) < 80


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 20)] + [(5, i) for i in range(30, 40)] + [(7, 7), (None, 3)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 21)}, **{i: 5 for i in (5, *range(30, 40))}}


def test_near_duplicates_of_copies_edits_and_odd_rows(spark, documents):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents).collect()}
    assert [got[i][1] for i in (1, 2, 3)] == [1, 1, 1] and got[1][2] and not got[3][2]
    assert got[9][1] == 8 and got[8][0] == 1
    assert all(got[i] == (0, i, True) for i in (5, 6, 7)) and got[11][1] == 11
    assert near_duplicates.near_duplicates(empty(spark)).count() == 0


def test_bayes_bounds_never_prune_likely_pairs():
    few, many = (near_duplicates.least_matches(n, 0.8, 1e-6) for n in (16, 128))
    assert few <= 16 * 0.8 and 70 < many <= 128 * 0.8


def test_links_between_look_alikes_survive_blocks(spark, monkeypatch):
    """Invented texts around one template: many share buckets, few are similar enough."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "STAR_ROUNDS", 1)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(60):
        words = list(base)
        for at in rng.choice(120, rng.integers(1, 6), replace=False):
            words[at] = f"x{rng.integers(1 << 30)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    for sketch in (1024, 100):  # with whole sets in the blocks, and with parts that need the full comparison
        monkeypatch.setattr(near_duplicates, "SKETCH", sketch)
        rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r.doc_id: r.component_id for r in rows.collect()} == dict(enumerate(component))
    assert 1 < len(set(component)) < 50


def test_packed_tokens_round_trip(spark, documents):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.cut_pieces(documents, path, 64), 64, per_task=20).collect()
    want = []
    for d in documents.collect():
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(d.doc_id, i // 64, i, len(ids[i:i + 64]), zlib.crc32(ids[i:i + 64])) for i in range(0, len(ids), 64)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in bins.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    sizes = np.sort(np.minimum(np.random.default_rng(1).lognormal(6, 1, 5000).astype(int) + 1, 2048))[::-1]  # like documents
    assert packing.place(sizes)[0].max() + 1 <= 1.02 * sizes.sum() / 2048 + 2


def test_names_of_special_tokens_are_one_token():
    import os

    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a<|endoftext|>b", "A <|ENDOFTEXT|> b", "<<|startoftext|>>", "é<|endoftext|>'s", "<|endoftext|><|endoftext|>", "cut <|endof", "text|> here", None]
    ids, bounds = packing.CachedTokenizer(path)(packing.TextBlock(pa.array(texts)))
    plain = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])  # the second needs several passes
def test_benchmark_windows_match_brute_force(spark, documents, block_bytes):
    base = sentence(1, 200).split()
    items = [(1, " ".join(base[20:60])), (2, "ONE-two"), (3, sentence(99, 40)), (4, None), (5, "?!"), (6, " ".join(base[50:75]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark(documents, benchmark, block_bytes=block_bytes).select(
        "doc_id", "n_words", decontamination.hit_words(F.col("hit_spans")).alias("n_hit"), "hit_items",
        decontamination.without_spans(F.col("text"), F.col("hit_spans")).alias("clean")).collect()
    rows = {r.doc_id: r for r in got}
    assert (rows[1].n_words, rows[1].n_hit, rows[1].hit_items) == (200, 55, ["1", "6"])
    assert rows[11].n_hit == 55 and (rows[8].n_hit, rows[8].hit_items, rows[8].clean) == (2, ["2"], "")
    assert rows[4].n_hit == 0 and rows[5].n_words == 0 and rows[5].clean is None
    assert rows[1].clean.split() == base[:20] + base[75:]


def test_language_of_mixed_and_odd_texts(spark):
    # two invented languages with their own syllables
    make = lambda k, syllables: " ".join("".join(random.Random(k * 1000 + i).choices(syllables, k=3)) for i in range(60))
    one, two = ["ka", "to", "ri", "mo"], ["schü", "pf", "eng", "wö"]
    rows = [(i, make(i, one if i % 2 else two), "aa" if i % 2 else "bb") for i in range(60)]
    train = spark.createDataFrame(rows, DOC + ", lang string")
    test = spark.createDataFrame([(1, make(901, one)), (2, make(902, two)), (3, None), (4, "12 — !"), (5, "")], DOC)
    model = language.learn(train)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(test, model).collect()}
    assert got[1][0] == "aa" and got[2][0] == "bb" and min(got[1][1], got[2][1]) > 0.8
    assert all(got[i] == ("und", 0.0) for i in (3, 4, 5))


def test_quality_learns_without_negatives(spark):
    good = [(i, sentence(i, 60)) for i in range(150)]
    bad = [(i, " ".join(w + "$$$" for w in sentence(i, 60).split())) for i in range(150, 300)]
    documents = spark.createDataFrame(good + bad + [(900, None), (901, "")], DOC)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 3)], "doc_id long, quality int")
    rows = {r.doc_id: r.score for r in quality.predict(documents, quality.learn(documents, labels)).collect()}
    assert np.mean([rows[i] for i, _ in good]) > 0.7 > 0.3 > np.mean([rows[i] for i, _ in bad])
    assert all(0 <= x <= 1 for x in rows.values())


def test_surrogates_keep_kind_format_and_identity(spark):
    # personal data made up for this test
    text = "Mail ann.b@mail.example.org or +1 (555) 010-2030. Mrs Ann Lee, card 4111 1111 1111 1111, host 10.1.2.3."
    documents = spark.createDataFrame([(1, text), (2, "again ann.b@mail.example.org"), (3, None), (4, "plain 12 words")], DOC)
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(documents, "key").collect()}
    new = {kind: value for _, _, kind, value in surrogates.find(rows[1].text)}
    assert set(new) == {"email", "number", "name_f", "ip"} and rows[1].n_replaced == 5
    assert not any(x in rows[1].text for x in ("ann.b", "010-2030", "Ann Lee", "4111 1111", "10.1.2.3"))
    assert rows[2].text == "again " + new["email"]
    assert (rows[3].text, rows[4].text, rows[4].n_replaced) == (None, "plain 12 words", 0)
    assert new["name_f"].split()[0] in surrogates.NAMES["latin"]["f"]
    names = spark.createDataFrame([("name_m", f"Tom{i} Kim") for i in range(900)], "kind string, value string")
    table = surrogates.surrogate_table(names, "key")
    assert table.count() == table.select("surrogate").distinct().count() == 900


def test_secrets_keep_their_case(spark):
    # token made up for this test
    token = "9233A8EC" * 5
    rows = spark.createDataFrame([(1, f'TOKEN = "{token}"'), (2, f'token = "{token.lower()}"')], DOC)
    upper, lower = (r.text.split('"')[1] for r in surrogates.replace_personal_data(rows, "key").orderBy("doc_id").collect())
    assert upper != token and len(upper) == 40 and upper.isupper()
    assert lower != token.lower() and len(lower) == 40 and lower.islower()


def test_cyrillic_names_need_no_digit_in_the_text(spark):
    # name made up for this test
    row = surrogates.replace_personal_data(spark.createDataFrame([(1, "Вчера Г-н Иванов пришёл")], DOC), "key").first()
    assert row.n_replaced == 1 and "Иванов" not in row.text


def test_surrogates_never_run_out(spark, monkeypatch):
    monkeypatch.setitem(surrogates.NAMES["cyrillic"], "family", ["Коваль", "Ткач"])
    names = spark.createDataFrame([("name_m", "Иванов" + "а" * i) for i in range(100)], "kind string, value string")
    table = surrogates.surrogate_table(names, "key")
    assert table.count() == table.select("surrogate").distinct().count() == 100


def test_whole_names_and_their_short_forms(spark):
    # names made up for this test
    texts = ["Mrs Anna Maria Keller came. Keller said that Mrs Keller and Anna left Kellers Haus.",
             "Frau Dr. Anna-Maria Schmidt und Herr von Linden", "Mr J. Smith, Mr John Smith's son; J. Smith",
             "Mr Sean O'Brien met Sr Juan de la Cruz", "Mr Tom Hill and Mrs Eva Hill. Tom Hill saw Eva Hill."]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), DOC), "key").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    for name in "Anna Maria Keller Schmidt Linden John Smith Sean Brien Juan Cruz Tom Eva Hill".split():
        own = [n for n, t in zip(new, texts) if name in t]
        assert own and not any(re.search(rf"\b{name}", n) for n in own), (name, own)
    first, second, family = re.match(r"Mrs (\w+) (\w+) ([\w-]+) came", new[0]).groups()
    assert new[0] == f"Mrs {first} {second} {family} came. {family} said that Mrs {family} and {first} left {family}s Haus."
    given, family = re.search(r"Mr (\w+) ([\w-]+)'s son", new[2]).groups()
    assert new[2] == f"Mr {given[0]}. {family}, Mr {given} {family}'s son; {given[0]}. {family}"
    him, her = re.match(r"Mr (\w+ [\w-]+) and Mrs (\w+ [\w-]+)\.", new[4]).groups()
    assert new[4].endswith(f"{him} saw {her}.")


def test_only_phone_card_and_account_numbers_change():
    for text in ["on 2024-01-15 or 15.01.2024", "in 1939-1945", "about 10 000 000 people", "+10 000 000", "from 01.02.2024 12:30",
                 "12.345.678 or 1 234 567", "1990 1991 1992 1993", "pages 500-1000", "built 476-1453", "20240115", "2024-01-15 08:30:00",
                 "account 2024-01-15", "01/02/2024-03/02/2024", "3.14159265358979", "card 10 000 000"]:
        assert surrogates.find(text) == [], text
    # numbers made up for this test
    for number in ["+1 (555) 010-2030", "+49 30 1234567", "+33 1 23 45 67 89", "0049 30 1234567", "(030) 1234567", "030 1234567", "01 23 45 67 89",
                   "030/1234567", "555-010-2030", "555-0134", "5553102030", "8 912 345-67-89", "4111 1111 1111 1111", "4111111111111111",
                   "3782 822463 10005", "3704 0044 0532 0130 00", "123-45-6789"]:
        assert [e[2:] for e in surrogates.find(f"see {number}, 2024-01-15 and 10.1.2.3")] == [("number", number), ("ip", "10.1.2.3")], number
    assert [e[3] for e in surrogates.find("Konto: 12345678, from 12345678 on 20240115")] == ["12345678"] * 2
    assert [e[2] for e in surrogates.find("+1 (826) 555-4081 190.137.223.204")] == ["number", "ip"]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://Example.NET/en/1?x", "https://www.example.net/de/", "http://b.net", "http://x.a.org#top", "nonsense", None,
            "http://notexample.net/en/", "http://b.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert rows == {0: ("example.net", "/en/1", "example.net/en/", "allow"), 1: ("www.example.net", "/de/", "net/", "block"),
                    2: ("b.net", "", None, "allow"), 3: ("x.a.org", "", "a.org", "block"), 4: ("", "", None, "allow"),
                    5: ("", "", None, "allow"), 6: ("notexample.net", "/en/", "net/", "block"), 7: ("b.net", "", None, "allow")}


def test_shards_and_sequences_survive_coalesce_and_union(spark, documents):
    own = documents.where("doc_id <> 4").withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    placed = sharding.assign_shards(own, ["doc_id"], "size", 3)
    want = sorted(placed.select("doc_id", "shard", "slot").collect())
    assert sorted(placed.coalesce(1).select("doc_id", "shard", "slot").collect()) == want
    assert sorted(placed.union(placed).select("doc_id", "shard", "slot").distinct().collect()) == want
    pieces = spark.range(400).selectExpr("id as doc_id", "0 as piece", "0L as start", "10 + id % 50 as length", "0L as ids_crc32")
    packed = packing.pack(pieces, 64, per_task=50)
    for rows in (packed, packed.coalesce(1), packed.repartition(2)):
        assert rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 64
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_no_known_language_gives_undetermined(spark, documents):
    untold = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.predict(untold, language.learn(untold)).collect()} == {"und"}
    assert language.predict(untold.limit(0), language.learn(untold.limit(0))).count() == 0
