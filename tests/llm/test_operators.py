"""Corpus operators against brute force, round trips and held-out labels, on
small rows made up for the tests. The page, WARC and insult texts are invented."""

import hashlib
import math
import random
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, embeddings, html_text, language, mixing, sharding, simhash, token_counts, toxicity, warc
from tillroll.llm.common import connected_components

DOCS = "doc_id long, text string, source string, lang string, copies int, text_key string, block string"
ODD = [
    (1, None, None, None, 1, "x", "a"),
    (2, "", "b", "en", None, None, None),
    (3, " \t\n ", "b", "en", 1, "x", "a"),
    (4, "one", "b", "en", 1, "x", "a"),
    (5, "same text " * 20, "a", "en", 1, "x", "a"),
    (6, "same text " * 20, "a", None, 1, "x", "a"),
    (6, "same text " * 20, "a", None, 1, "x", "a"),
    (None, "no id here", "é", "fr", 1, "x", "a"),
    (8, "long words run on " * 30_000, "b", "en", 1, "x", "a"),
    (9, "x" * 200_000, "b", "en", 1, "x", "a"),
    (10, "١٢٣ 456 !?", "b", "en", 1, "x", "a"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (200, None)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {n: 100 for n in range(101, 140)}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The quick brown Fox jumps over the quick brown fox again".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The quick brown Fox\njumps over  the quick brown fox again") % 2**64 == want
    assert simhash.fingerprint("A b") % 2**64 == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


@pytest.mark.parametrize("large_block", [1000, 3])
def test_fingerprint_links_match_all_pairs(spark, large_block):
    draw = random.Random(5)
    values = set()
    for _ in range(12):
        center = draw.getrandbits(64)
        values |= {center ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(4))}) for _ in range(12)}
    values = sorted(v - (v >> 63 << 64) for v in values)
    rows = spark.createDataFrame([(v, v) for v in values], "id long, fingerprint long")
    links = simhash.fingerprint_links(rows, large_block=large_block)
    got = {v: v for v in values} | dict(map(tuple, connected_components(links).collect()))
    assert got == smallest_reachable(values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)


def test_near_copies_of_odd_rows(odd):
    groups = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicate_groups(odd).collect())
    assert len(groups) == len(ODD)
    assert {(1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (4, 4)} <= set(groups)
    kept = simhash.drop_near_duplicates(odd)
    assert set(kept.columns) == set(odd.columns)
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, None, 8, 9, 10}


def test_shards_are_gapless_and_move_only_to_the_new_one(spark):
    rows = spark.range(3000).withColumnRenamed("id", "doc_id")
    two, three = ([r.shard for r in rows.select("doc_id", sharding.rendezvous_shard(F.col("doc_id"), w).alias("shard")).orderBy("doc_id").collect()] for w in ([1, 3], [1, 3, 1]))
    assert all(a == b or b == 2 for a, b in zip(two, three, strict=True))
    assert 0.7 < sum(two) / 3000 < 0.8 and 0.16 < three.count(2) / 3000 < 0.24
    slots = {}
    for blocks in (1, 50):
        placed = sharding.with_slots(rows.withColumn("shard", F.col("doc_id") % 3), "doc_id", blocks).collect()
        slots[blocks] = sorted((r.shard, r.slot, r.doc_id) for r in placed)
    assert slots[1] == slots[50]
    assert [s[:2] for s in slots[1]] == [(shard, slot) for shard in range(3) for slot in range(1000)]


def test_shards_of_odd_rows(odd, tmp_dir):
    placed = sharding.assign_shards(odd, [1.0] * 4)
    assert placed.count() == len(ODD) and placed.columns[-2:] == ["shard", "slot"]
    sharding.write_shards(placed, f"{tmp_dir}/shards")
    assert placed.sparkSession.read.parquet(f"{tmp_dir}/shards").count() == len(ODD)


def test_pivotal_rounding_keeps_the_words():
    draw = np.random.default_rng(1)
    part, size = draw.random(500), draw.integers(1, 90, 500).astype(float)
    rounded = mixing.pivotal_round(part, size, draw.random(500))
    assert ((rounded > 0) & (rounded < 1)).sum() <= 1
    assert math.isclose((rounded * size).sum(), (part * size).sum(), rel_tol=1e-9)
    mean = np.mean([mixing.pivotal_round(np.array([0.3, 0.6, 0.5]), np.array([5.0, 2.0, 9.0]), draw.random(3)) for _ in range(4000)], 0)
    assert np.abs(mean - [0.3, 0.6, 0.5]).max() < 0.03


def test_targets_fill_up_by_weight(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, None: 40}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True))
    want, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        if not full:
            break
        want |= {s: 2.0 * sizes[s] for s in full}
        open_sources -= full
        left -= sum(2 * sizes[s] for s in full)
    assert got == pytest.approx(want | share)


def test_mix_reaches_targets_through_levels(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 30)), "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_copies(docs, bucket_rows=100).collect()
    for source in "abc":
        own = [r for r in plan if r.source == source]
        assert len(own) == 1000 and abs(sum(r.copies * r.size for r in own) - own[0].target) <= 30
    assert sorted(plan) == sorted(mixing.plan_copies(docs.repartition(7), bucket_rows=100).collect())


def test_mix_of_odd_rows(odd):
    copies = {(r.id, r.source): r.copies for r in mixing.plan_copies(odd).collect()}
    mixed = mixing.mix_sources(odd)
    assert mixed.columns == odd.columns
    assert mixed.count() == sum(copies[(r[0], r[2])] for r in ODD)


def similar_by_brute_force(rows, least):
    def cosine(a, b):
        if not a or not b or len(a) != len(b) or any(v is None or not math.isfinite(v) for v in (*a, *b)) or not any(a) or not any(b):
            return 0
        return sum(x * y for x, y in zip(a, b, strict=True)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    near = {(a[0], b[0]) for a in rows for b in rows if a[0] != b[0] and cosine(a[1], b[1]) >= least}
    groups = smallest_reachable([r[0] for r in rows], lambda a, b: (a, b) in near)
    return {i: (sum(a == i for a, _ in near), groups[i]) for i, _ in rows}


@pytest.mark.parametrize("block_rows", [2000, 7])
def test_similar_vectors_match_all_pairs(spark, block_rows):
    draw = np.random.default_rng(2)
    rows = []
    for center in draw.normal(size=(15, 24)):
        rows += [(center + draw.normal(size=24) * 0.15).tolist() for _ in range(8)]
    rows += [rows[0], rows[0], [2 * v for v in rows[0]], None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [1.0, 2.1], [5.0]]
    rows = [(i, v) for i, v in enumerate(rows)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.similar_vectors(data, block_rows=block_rows).collect()}
    want = similar_by_brute_force(rows, 0.9)
    assert found.keys() == want.keys()
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert all(found[i] == (0, i) for i in (123, 124, 125, 126, 127, 128, 131))


def hits_by_brute_force(text, items, window=10):
    words, hit, names = decontaminate.words_of(text), set(), set()
    for item, item_text in items:
        own = decontaminate.words_of(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1) if own else ():
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(names)


def test_one_row_stays_of_near_copies_that_share_or_lack_an_id(spark):
    one, two = "some words in a row that are the same", "other words which nothing else has here"
    rows = [(2, one), (1, one), (1, one), (None, one), (None, two), (None, two), (1, "a third text with the id of the first")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (None, two), rows[-1]], key=str)


def test_benchmark_hits_match_brute_force(spark):
    draw = random.Random(4)
    text = lambda n: " ".join(draw.choice("ab cd ef gh ij kl".split()) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([14, 12, 10, 3, 2, 1, 30])] + [(7, None), (8, "…"), (10, "été"), (None, "lost item"), (11, "été")]
    docs = [text(draw.randrange(40)) for _ in range(60)] + [items[0][1].upper() + "!", items[6][1] * 3, None, "", "Été été ÉTÉ", "a lost-item.", "ab"]
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_hits(rows, bench).collect()}
    assert found == {i: hits_by_brute_force(t, items) for i, t in enumerate(docs)}
    kept = decontaminate.drop_contaminated(rows, bench)
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(docs) if not hits_by_brute_force(t, items)[1]}
    assert decontaminate.benchmark_hits(rows, bench.limit(0)).where("n_hit > 0").count() == 0


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 1, 5, 5, 9, 20]
    rows = {r.context_limit: r for r in token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()}
    assert rows.keys() == set(lengths)
    for limit, row in rows.items():
        assert row.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert row.documents_over == sum(n > limit for n in lengths) and row.total_tokens == sum(lengths)
        assert row.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_token_lengths_match_the_encoder(odd):
    counted = token_counts.token_lengths(odd, token_counts.default_ranks_file()).select("text", "n_tokens").collect()
    with open(token_counts.default_ranks_file(), "rb") as file:
        encoding = token_counts._encoding(file.read())
    assert all(r.n_tokens == len(encoding.encode_ordinary(r.text or "")) for r in counted)


def test_archives_round_trip(spark, tmp_dir):
    # A made-up record inside a payload must stay part of that payload.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    payloads = [None, "", inner, "x" * 200, "x" * 200, inner * 40, inner * 40, "WARC/1.", "é\r\n\r\n" * 30, "y" * 99, "y" * 99]
    pages = spark.createDataFrame([(i, "http://a.example/b c\r\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    for compression in ("none", "gzip"):
        path = f"{tmp_dir}/{compression}"
        warc.write_archives(pages.repartition(2), path, compression=compression)
        records = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
        assert len(records) == len(payloads)
        for i, text in enumerate(payloads):
            record = records[f"<urn:x-page:{i}>"]
            first = payloads.index(text)
            revisit = first != i and len(text.encode()) >= 100
            assert record.record_type == ("revisit" if revisit else "response")
            assert record.refers_to == (f"<urn:x-page:{first}>" if revisit else None)
            assert record.payload == (b"" if revisit else (text or "").encode())
            assert record.digest == "sha256:" + hashlib.sha256((text or "").encode()).hexdigest()


def test_pointer_jumping_skips_false_starts():
    starts, successors = np.array([0, 10, 15, 30, 40]), np.array([10, 30, 40, 40, 99])
    assert warc.true_records(starts, successors).tolist() == [True, True, False, True, True]


def test_main_text_follows_the_host(spark):
    layout = "<html><head><title>T</title></head><body><header>Top</header><nav><a>Menu</a></nav><div class='c{}'>{}</div><aside>Side</aside><footer>End</footer></body></html>"
    body = "<h1>Ti<b>t</b>le</h1><p>One &amp; two<br>three<p>four\n  five<ul><li>six<li>seven</ul><div class='comments'>No!</div><form>Send</form><script>var a='</p>'</script>"
    pages = [(i, "http://H.example/x", layout.format(i, body)) for i in range(3)]
    pages += [(3, "http://h.example/y", "<p>other page entirely"), (4, None, None), (5, "bad url", ""), (6, "http://x.example", "<article><p>cut <b>off</b> he<!-- open <p>"), (7, "", "plain &lt;text")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    whole = "Title One & two three four five six seven"
    assert got == {0: whole, 1: whole, 2: whole, 3: "other page entirely", 4: "", 5: "", 6: "cut off he", 7: "plain <text"}


def main_text_of(html):
    page = html_text.Page(html)
    return page.text(page.paths[page.best()])


def test_main_text_keeps_all_of_an_article():
    blocks = f"<h1>Title</h1><p>Lead</p><div class='body'>{'long ' * 60}</div><div class='more'>{'more ' * 30}</div>"
    whole = " ".join(["Title Lead", *["long"] * 60, *["more"] * 30])
    for tag in ("article", "div", "section", "main"):
        page = f"<body><div><a>Home</a> | <a>News</a></div><{tag}>{blocks}</{tag}></body>"
        assert main_text_of(page) == whole
    apart = f"<body><div><a>Home</a></div><div><h1><a>Title</a></h1></div><div>{'long ' * 60}</div><div>{'more ' * 30}</div></body>"
    assert main_text_of(apart) == whole.replace("Lead ", "")


def test_main_text_keeps_wrappers_and_sections_named_like_surroundings():
    sections = "<section id='related-work'><h2>Related</h2><p>Work</p></section><h2 id='search-methods'>Search</h2><p>Ways</p>"
    around = "<div class='ad'>Buy</div><div class='cookie-notice'>Cookies</div><div id='sidebar-left'>Side</div>"
    comments = f"<div id='comments' class='comments-area'><article class='comment'>{'No! ' * 90}</article></div>"
    for wrapper in ("class='content-sidebar-wrap'", "class='with-sidebar'", "class='no-comments'", "id='search'"):
        for tag in ("article", "div"):
            page = f"<body class='no-comments'>{around}<div {wrapper}><{tag}><h1>Title</h1>{sections}</{tag}>{around}</div>{comments}</body>"
            assert main_text_of(page) == "Title Related Work Search Ways"
    assert main_text_of(f"<body>{around}<div class='content-sidebar-wrap'><p>{'word ' * 40}</p></div></body>") == " ".join(["word"] * 40)


def test_main_text_of_a_page_with_an_open_head():
    for start in ("<body><article>", "<article>", "<p>", "", "<noscript><img></noscript><body>"):
        assert main_text_of(f"<html><head><meta charset='utf-8'><title>T</title>{start}Text") == "Text"


def test_main_text_of_a_wider_page_than_its_host_agrees_on(spark):
    narrow = "<body><div class='page'><div class='body'>Text of a page</div></div></body>"
    wide = "<body><div class='page'><p>First half</p><div><a>Sources</a></div><div class='body'>The longer second half</div></div></body>"
    pages = [(i, "http://h.example", narrow) for i in range(3)] + [(3, "http://h.example", wide)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0] == "Text of a page" and got[3] == "First half Sources The longer second half"


def test_pages_that_look_different_follow_their_host(spark):
    page = "<body><div class='related-posts'>{}</div><div class='story'>{}</div></body>"
    pages = [(i, "http://h.example", page.format("Other news", "The story " * 9)) for i in range(6)]
    pages.append((6, "http://h.example", page.format("Much other news " * 9, "A short story")))
    boxed = "<body><div class='promo-{}-box'>{}</div><div>{}</div></body>"
    pages += [(10 + i, "http://i.example", boxed.format(i, "The story " * 9, "By me")) for i in range(6)]
    pages.append((16, "http://i.example", boxed.format(6, "<a>A short story</a> told", "By me and many others")))
    pages.append((20, "http://alone.example", pages[6][2]))
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0] == " ".join(["The story"] * 9) and got[6] == "A short story"
    assert got[16] == "A short story told By me and many others"
    assert got[20].startswith("Much other news")


def test_main_text_keeps_formulas_programs_and_oddly_named_parts():
    parts = (
        "<math><mi>x</mi><annotation>\\x</annotation></math><pre><code><span class='token comment'># add</span> a+b</code></pre>"
        "<div class='search'>How we searched</div><div class='related'>What is related</div>"
        "<div class='related'><a>Read this next</a></div><div class='ad'>Buy</div>"
    )
    assert main_text_of(f"<body><article><h1>Title</h1>{parts}</article></body>") == "Title x # add a+b How we searched What is related"


def test_main_text_of_deeply_nested_pages():
    for start in ("<div class='a'>", "<b>", "<p><b>", "<table><tr><td>", "<p><table><td><b><hr>"):
        began = time.monotonic()
        assert main_text_of(start * 100_000 + "text") == "text"
        assert time.monotonic() - began < 20


def test_language_of_held_out_texts(spark):
    words = {"en": "the and of that with this from have", "de": "der und nicht mit das von werden ist", "fr": "le la et que dans pour est une"}
    draw = random.Random(6)
    rows = [(f"{lang} " * 0 + " ".join(draw.choices(words[lang].split(), k=12)), lang) for lang in words for _ in range(60)]
    draw.shuffle(rows)
    model = language.fit_languages(spark.createDataFrame(rows[:90] + [(None, "en"), ("123", "de"), ("ohne", None)], "text string, lang string"))
    told = language.with_language(spark.createDataFrame(rows[90:], "text string, lang string"), model).collect()
    assert sum(r.lang_pred == r.lang for r in told) >= 0.95 * len(told)
    assert all(0 <= r.lang_score <= 1 for r in told)


def test_languages_learn_from_different_texts_however_many_copies(spark):
    different = [(f"text {chr(97 + i % 26)}{chr(97 + i // 26)}", lang) for lang in ("en", "de") for i in range(60)]
    rows = different + [("one text", "de")] * 3000 + [("123", "en")] * 3000
    sample = language.sample_texts(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=100)
    assert sample.groupby("lang").size().to_dict() == {"en": 60, "de": 61}


def test_language_of_odd_rows(odd):
    told = {r.doc_id: r.lang_pred for r in language.with_language(odd, language.fit_languages(odd)).collect()}
    assert {i for i, lang in told.items() if lang == "und"} == {1, 2, 3, 10}
    empty = language.fit_languages(odd.limit(0))
    assert empty is None and {r.lang_pred for r in language.with_language(odd, empty).collect()} == {"und"}


def test_grammar_reads_context():
    insults = {"zorg": 5.0}
    found = lambda text: [match for match, _ in toxicity.clause_matches(text.split(), insults)]
    assert found("a zorg") == ["insult"]
    assert found("you are a zorg") == found("zorg that you are") == ["aimed insult"]
    assert found("you are not a zorg") == ["denied insult"]
    assert found("she said he was a zorg") == found("she said he was not a zorg") == ["reported insult"]
    assert found("i will hurt you") == ["threat"]
    assert found("i will never hurt you") == ["denied threat"]
    assert found("he said i will hurt you") == ["reported threat"]
    assert found("hurt feelings heal with time you know") == []


def test_composed_transducers_do_what_they_do_in_turn():
    draw = random.Random(3)
    for _ in range(300):
        state, states = "", [""] * 4
        for symbol in draw.choices(toxicity.WORDS, k=12):
            state, result = toxicity.GRAMMAR.arcs[state, symbol]
            for i, part in enumerate((toxicity.THREAT, toxicity.DENIAL, toxicity.SPEECH, toxicity.AIM)):
                states[i], symbol = part.step(states[i], symbol)
            assert result == symbol


def test_denied_and_reported_insults_are_told_from_meant_ones(spark):
    """Made-up clauses: with labels that follow their meaning, the grammar beats
    a test for any learned word on texts that it hasn't seen."""
    draw = random.Random(8)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    common = "are what a that all is was of some she he they".split()
    meant = ["you are a {}", "what a {}", "{} that you are", "they are all {}"]
    harmless = ["you are not a {}", "she said he was a {}", "nobody is a {}", "he wrote of some {}"]
    docs, labels = [], []
    for i in range(1500):
        toxic, insulting = int(i % 3 == 0), i % 3 == 0 or i % 30 == 1
        clauses = [" ".join(draw.choices(plain, k=8) + draw.choices(common, k=3)) for _ in range(4)]
        if insulting:
            clauses.insert(draw.randrange(5), draw.choice(meant if toxic else harmless).format(draw.choice(["zorg", "blarf", "quib"])))
        docs.append((i, ". ".join(clauses)))
        labels.append((i, toxic))
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit_toxicity(documents, spark.createDataFrame(labels[:900], "doc_id long, toxic int"))
    assert {"zorg", "blarf", "quib"} <= set(model.insults)
    unseen = [(text, toxic) for (_, text), (_, toxic) in zip(docs[900:], labels[900:], strict=True)]
    by_grammar = sum((model.score(text) >= 0.5) == bool(toxic) for text, toxic in unseen)
    by_word = sum(any(w in text for w in ("zorg", "blarf", "quib")) == bool(toxic) for text, toxic in unseen)
    assert by_grammar == len(unseen) > by_word


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(7)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    docs, labels = [], []
    for i in range(900):
        words, toxic = draw.choices(plain, k=40), int(i % 5 == 0)
        for _ in range(3 * toxic):
            words[draw.randrange(40)] = draw.choice(["zorg", "blarf"])
        docs.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs += [(1000, None), (1001, "")]
    documents, marks = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels[:600] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, marks)
    assert set(model.insults) == {"zorg", "blarf"}
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(documents, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[600:])
    assert scores[1000] == scores[1001] < 0.5
    unlearned = toxicity.fit_toxicity(documents, marks.limit(0))
    assert unlearned.insults == {} and unlearned.score("I will kill you") > unlearned.score("hello")


def test_long_runs_of_white_space_are_counted(spark):
    with open(token_counts.default_ranks_file(), "rb") as file:
        encoding = token_counts._encoding(file.read())
    for text in (" " * 12_000, " " * 12_000 + "a", "ab" + "\n" * 15_000 + "9", "a" + " \t" * 9_000 + "!", " " * 10_000 + "\x1c" + " " * 10_000 + "b"):
        assert token_counts.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert token_counts.count_tokens(encoding, " " * 2_000_000 + "a") == 2_000_000


def test_long_texts_keep_the_language_of_their_parts(spark):
    rng = random.Random(8)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(400)] for lang, letters in (("a", "abcdeio"), ("b", "nrstuio"))}
    rows = [(" ".join(rng.choices(words[lang], k=60)), lang) for lang in "ab" for _ in range(40)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(6_000)]
    long = rng.sample(noise + rng.choices(words["b"], k=200_000), k=206_000)
    told = language.with_language(spark.createDataFrame([(" ".join(long),)], "text string"), model).first()
    assert told.lang_pred == "b" and told.lang_score > 0.7
    mixed = [(" ".join("".join(rng.choices("vwxyz", k=4)) for _ in range(50)),), (rows[0][0],)]
    kept = language.drop_unidentified(spark.createDataFrame(mixed, "text string"), model, least_score=0.6).collect()
    assert [r.text for r in kept] == [rows[0][0]]
