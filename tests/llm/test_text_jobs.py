"""The text jobs against plain versions of what they compute. All texts, pages and chats here are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, keep_one_of_near_copies
from tripcraft.llm import page_text
from tripcraft.llm.benchmark_overlap import find_overlaps, words_of
from tripcraft.llm.byte_contexts import score_texts
from tripcraft.llm.chat_perspectives import rotate_perspectives
from tripcraft.llm.components import connected_components
from tripcraft.llm.page_text import extract_main_text
from tripcraft.llm.pair_index_bpe import encode_texts, tokenizer_definition
from tripcraft.llm.quality_model import rising_curve, score_quality
from tripcraft.llm.repeated_passages import cut_repeats, repeated_starts
from tripcraft.llm.shingle_join import group_near_copies
from tripcraft.llm.url_rules import PAGE_RULES, judge_urls
from tripcraft.llm.vector_lattice import link_vectors

TEXTS = "doc_id long, text string, n_words string, cell string"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choice("abdeglmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Near copies, exact copies, shared passages, one very long text, nulls, empty texts and a repeated row."""
    base, passage = words(1, 300), words(2, 60)
    near = [*base]
    near[7] = "changed"
    texts = [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, " ".join([*words(3, 80), *passage, *words(4, 50)])),
        (5, " ".join([*words(5, 90), *passage, *words(6, 40)])), (6, None), (7, ""), (8, " \n\t"), (9, "One two"), (10, "one TWO"),
        (11, "é漢字 <|endoftext|> it's 42!! \x00 " * 3), (12, " ".join(words(7, 30_000))), (13, "ab " * 400), (9, "One two"), (None, "no key"),
    ]
    return spark.createDataFrame([(i, text, "x", None) for i, text in texts], TEXTS)


def rows(df):
    return [row.asDict() for row in df.collect()]


def test_near_copies_share_a_group(odd_texts):
    found = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in rows(group_near_copies(odd_texts))}
    assert found[1, 296] == found[2, 296] == found[3, 296] == 1
    assert found[10, 1] == found[9, 1] == 9
    assert found[6, 0] == 6 and found[7, 0] == 7 and found[8, 0] == 8
    assert found[None, 1] is None
    assert {i for (i, _), group in found.items() if group == i} >= {4, 5, 11, 12, 13}


def test_texts_that_share_a_doc_id_are_kept_or_dropped_one_by_one(spark):
    copied, clean, twice = (" ".join(words(seed, 300)) for seed in (1, 2, 3))
    texts = [(1, copied), (5, copied + " end"), (5, clean), (5, clean), (7, twice), (7, twice + " end"), (None, copied)]
    kept = keep_one_of_near_copies(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"][:99]) for r in kept) == [(0, copied[:99]), (1, copied[:99]), (5, clean[:99]), (7, twice[:99])]


def test_repeated_passages_are_cut(odd_texts):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in rows(odd_texts)]
    seen = Counter(text[i : i + 200] for _, text in texts for i in range(len(text) - 199))
    expected = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected.append((doc_id, int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])))
    got = [(r["doc_id"], r["cut"]["n_removed"], bytes(r["cut"]["kept"])) for r in rows(cut_repeats(odd_texts))]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_a_passage_that_repeats_only_itself_is_cut_at_any_place(spark):
    texts = [(at, " ".join(words(at, 1000))[:at] + "x" * 260) for at in (100, 3990)]
    for row in texts:  # one by one, as the passage would be repeated otherwise
        found = cut_repeats(spark.createDataFrame([row], "doc_id long, text string")).first()["cut"]
        assert (found["n_removed"], found["n_spans"]) == (260, 1)


@pytest.mark.parametrize("seed", range(20))
def test_index_finds_every_repeated_string(seed):
    draw = random.Random(seed)
    text = b"".join(bytes(draw.choice(b"abc") for _ in range(draw.randint(0, 60))) + b"\xff" for _ in range(6))
    length = draw.choice([8, 9, 12])
    strings = Counter(text[i : i + length] for i in range(len(text) - length + 1))
    repeated = [i for i in range(len(text) - length + 1) if strings[text[i : i + length]] > 1 and 0xFF not in text[i : i + length]]
    assert sorted(repeated_starts(np.frombuffer(text, np.uint8), length)) == repeated


def test_benchmark_passages_are_found_in_one_or_more_rounds(spark, odd_texts):
    passage = words(2, 60)
    items = spark.createDataFrame([(1, " ".join(passage[5:25]).upper()), (2, "Two"), (3, None), (None, "it"), (10, "absent words")], "item_id long, text string")
    once = find_overlaps(odd_texts, items)
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows(once)}
    assert found[4] == (190, 20, ["1"]) and found[5] == (190, 20, ["1"])
    assert found[9] == (2, 1, ["2"]) and found[6] == (0, 0, []) and found[11][1:] == (3, [])
    assert sorted(once.collect(), key=str) == sorted(find_overlaps(odd_texts, items, round_bytes=50).collect(), key=str)
    assert words_of("Ab-é1 C".encode()) == [b"ab", "é1".encode(), b"c"]


def test_benchmark_words_equal_a_comparison_of_all_places(spark):
    draw = random.Random(5)
    texts = [[draw.choice(["a", "B", "it's", "7", "é"]) for _ in range(draw.choice([0, 3, 9, 40, 200]))] for _ in range(60)]
    items = [draw.choice(texts)[(at := draw.randrange(30)) : at + draw.choice([1, 4, 5, 12])] for _ in range(30)]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = [[word.findall(" ".join(x).replace("B", "b")) for x in table] for table in (texts, items)]
    expected = []
    for i, own in enumerate(split[0]):
        hit, found = set(), set()
        for item, other in enumerate(split[1]):
            size = min(5, len(other))
            windows = [other[n : n + size] for n in range(len(other) - size + 1)] if other else []
            for at in range(len(own)):
                if size and own[at : at + size] in windows:
                    hit.update(range(at, at + size))
                    found.add(str(item))
        expected.append((i, len(own), len(hit), sorted(found)))
    documents, benchmark = (
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(table)], f"{key} long, text string")
        for table, key in ((texts, "doc_id"), (items, "item_id"))
    )
    assert sorted(map(tuple, find_overlaps(documents, benchmark, window=5).collect())) == expected


def test_tokens_equal_the_tokenizers_library(odd_texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [(r["doc_id"], r["text"] or "") for r in rows(odd_texts)]
    expected = [(i, library.encode(text, add_special_tokens=False).ids, text) for i, text in texts]
    got = [(r["doc_id"], r["ids"], r["decoded"]) for r in rows(encode_texts(odd_texts, tokenizer_definition()))]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_word_baseline_and_byte_model(odd_texts):
    found = rows(score_texts(odd_texts, F.lit(1)))
    texts = Counter()
    held = {r["doc_id"]: r["held_out"] for r in found}
    for r in rows(odd_texts):
        if not held[r["doc_id"]]:
            texts.update([*(r["text"] or "").encode().lower().split(), None])
    total = sum(texts.values())
    source = {r["doc_id"]: r["text"] for r in rows(odd_texts)}
    for r in found:
        own = [*(source[r["doc_id"]] or "").encode().lower().split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(texts[w] > 0 for w in own), total)
        base = sum(math.log10((texts[w] + 0.5) / (total + 0.5 * (len(texts) + 1))) for w in own)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_byte_model_equals_a_plain_one(spark):
    draw = random.Random(3)
    texts = [(i, "".join(draw.choice("aab né\n") for _ in range(draw.choice([0, 1, 7, 90])))) for i in range(60)] + [(60, None), (None, "ab"), (7, "zq")]
    times = defaultdict(Counter)
    for key, text in texts:
        if zlib.crc32(str("" if key is None else key).encode()) % 5 != 1:
            symbols = [None] * 5 + [*(text or "").encode(), None]
            for at in range(5, len(symbols)):
                for order in range(6):
                    times[tuple(symbols[at - order : at])][symbols[at]] += 1

    def probability(context, symbol):
        ruled_out, result = set(), 1.0
        for order in range(5, -1, -1):
            seen = {x: n for x, n in times[context[5 - order :]].items() if x not in ruled_out}
            whole = sum(seen.values()) + len(seen)
            if symbol in seen:
                return result * seen[symbol] / whole
            result *= len(seen) / whole if seen else 1
            ruled_out.update(seen)
        return result / (257 - len(ruled_out))

    expected = []
    for key, text in texts:
        symbols = [None] * 5 + [*(text or "").encode(), None]
        expected.append((str(key), sum(math.log10(probability(tuple(symbols[at - 5 : at]), symbols[at])) for at in range(5, len(symbols)))))
    found = score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.pmod("doc_id", F.lit(3))).collect()
    got = sorted((str(r["doc_id"]), r["score"]) for r in found)
    assert [key for key, _ in got] == [key for key, _ in sorted(expected)]
    assert [score for _, score in got] == pytest.approx([score for _, score in sorted(expected)], rel=1e-5)


def test_quality_scores_tell_noise_from_prose(spark):
    docs = [(i, " ".join(words(i, 80)) + "." if i % 2 else "!!! ###" * 30 + str(i)) for i in range(400)]
    documents = spark.createDataFrame([*docs, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id long, quality int")
    found = rows(score_quality(documents, labels))
    held = [r for r in found if r["held_out"] and r["doc_id"] < 400]
    assert len(found) == 402 and all(0 <= r["score"] <= 1 for r in found)
    assert sum((r["score"] >= 0.5) == r["doc_id"] % 2 for r in held) > 0.95 * len(held)
    assert {r["score"] for r in rows(score_quality(documents, labels.limit(0)))} == {0.5}
    places, levels = rising_curve(np.arange(4.0), np.ones(4), np.array([0.0, 1.0, 0.0, 1.0]))
    assert levels.tolist() == [0.0, 0.5, 1.0] and places.tolist() == [0.0, 1.5, 3.0]


def test_longest_fitting_rule_decides(spark):
    urls = {
        "http://A.Example.org/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"), "https://x.org/": ("x.org", "/", "org/", "allow"),
        "https://x.org": ("x.org", "", None, "allow"), "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "x.org/": ("", "", None, "allow"),
        "http://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id long, url string")
    found = {r[0]: tuple(r[1:]) for r in judge_urls(pages, PAGE_RULES).collect()}
    assert found == {**dict(enumerate(urls.values())), 99: ("", "", None, "allow")}


def test_verdicts_equal_a_trial_of_every_rule(spark):
    draw = random.Random(8)
    rules = (*PAGE_RULES, ("allow", "a.example.org/es/x"), ("block", "a.org/"), ("allow", "b.org/"), ("block", "example.org/en/12"), ("block", "com/fr/"))
    hosts = [".".join(draw.choice(["a", "b", "Example", "xexample"]) for _ in range(n)) + end for n in (0, 1, 2) for end in (".org", ".com", "org", ".net", "") for _ in range(4)]
    urls = [f"http://{host.lstrip('.')}{draw.choice(['', '/', '/es/', '/es/x/', '/en/1', '/en/123', '/fr/', '/de/?a=/b', '?/es/'])}" for host in hosts * 5]
    expected = []
    for i, url in enumerate(urls):
        host, path = re.match("http://([^/?#]*)([^?#]*)", url).groups()
        host = host.lower()
        fitting = [
            (len(rule), rule, verdict) for verdict, rule in rules
            if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
        ]
        expected.append((i, host, path, *(max(fitting)[1:] if fitting else (None, "allow"))))
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    assert sorted(map(tuple, judge_urls(pages, rules).collect())) == expected


def test_each_speaker_learns_its_own_turns(spark):
    chat = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, None, "?"), (1, 70, "ann", "Bye"), (2, 0, "system", "x")]
    found = rows(rotate_perspectives(spark.createDataFrame(chat, "conv_id long, turn long, role string, text string")))
    assert sorted((r["speaker"], r["part"], r["n_turns"], r["n_learned"]) for r in found) == [("ann", 0, 4, 1), ("ann", 1, 2, 1), ("bob", 0, 4, 1), ("bob", 1, 2, 0)]
    ann = next(r for r in found if r["speaker"] == "ann" and r["part"] == 0)
    assert [ann["text"][s["start"] : s["end"]] for s in ann["learned"]] == ["Hi<|im_end|>"]
    assert "user name=bob" in ann["text"] and "user name=unknown" in ann["text"]


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(200, 16))
    vectors[100:150] = vectors[0] + draw.normal(size=(50, 16)) * 0.05
    vectors[150:160] = vectors[1]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame([*enumerate([*vectors.tolist(), *odd])], "vec_id long, embedding array<float>")
    units = np.float32(vectors).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in rows(link_vectors(table))}
    assert [found[i]["n_links"] for i in range(200)] == links.tolist()
    assert {found[i]["component_id"] for i in range(100, 150)} == {0} and {found[i]["component_id"] for i in range(150, 160)} == {1}
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(200, 205))


@pytest.mark.parametrize("sent", [page_text.SENT_BYTES, 0])
def test_main_text_follows_the_hosts_layout(spark, monkeypatch, sent):
    monkeypatch.setattr(page_text, "SENT_BYTES", sent)
    page = "<body><nav>Menu</nav><div class='text{0}'><h1>Title &amp; {0}</h1><p>Some <b>bold</b> words,\n  enough of them.<p>More</div><div class=comments>No</div><footer>c</footer>"
    pages = [(i, "http://a.com/x", page.format(i)) for i in range(3)] + [(7, None, None), (8, "http://a.com/", ""), (9, "http://b.com", "plain <script>x</script>text")]
    texts = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    if sent:
        assert "hashpartitioning" not in texts._jdf.queryExecution().executedPlan().toString()  # pages stay in their tasks
    found = {r["page_id"]: r["text"] for r in rows(texts)}
    assert found[2] == "Title & 2 Some bold words, enough of them. More"
    assert found[7] == found[8] == "" and found[9] == "plain text"


@pytest.mark.parametrize("outer", ["article", "main", "div class=post"])
def test_main_text_keeps_title_lead_and_smaller_sections(spark, outer):
    page = "<body><nav>Menu</nav><{0}><h1>Title</h1><p>Lead</p><div class=entry>{1}</div><div class=more>{2}</div></{3}><div class=note>Tag line</div>"
    sizes = [(600, 400), (400, 600), (1000, 5)]
    pages = [(i, "http://a.com/x", page.format(outer, "a" * a, "b" * b, outer.split()[0])) for i, (a, b) in enumerate(sizes)]
    found = {r["page_id"]: r["text"] for r in rows(extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")))}
    assert found == {i: f"Title Lead {'a' * a} {'b' * b}" for i, (a, b) in enumerate(sizes)}


def test_names_leave_out_no_wrapper_of_the_main_text(spark):
    text, more, others = "Main text. " * 30, "More text. " * 15, "Reader comment. " * 60
    pages = {
        f"<div class=content-sidebar-wrap><main><p>{text}</main><div class=sidebar>No</div></div><div id=comments>{others}</div>": text,
        f"<div class='content has-sidebar'><p>{text}</div><div class=sidebar-left>No</div>": text,
        f"<div class=sidebar-layout><article>{text}</article><div class=comments-area><article class=comment-body>{others}</article></div></div>": text,
        f"<div class='post has-comments'>{text}</div><div class=post>{more}</div><ul class=comment-list><li class=comment>{others}</ul>": text + more,
        f"<div class=post>{text}</div><div class=related-posts><article>No</article></div><div class=site-notice>No</div>": text,
        f"<p class=share>Share this<p>{text}": "Share this " + text,
    }
    table = spark.createDataFrame([(i, f"http://{i}.com/", f"<body>{page}") for i, page in enumerate(pages)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in rows(extract_main_text(table))} == {i: text.strip() for i, text in enumerate(pages.values())}


def test_empty_tables_give_empty_results(spark, odd_texts):
    none = odd_texts.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (group_near_copies(none), cut_repeats(none), score_texts(none, F.lit(1)), encode_texts(none, tokenizer_definition()), link_vectors(vectors)):
        assert result.count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


@pytest.mark.parametrize("at_once", [0, 1000])
def test_components_are_named_by_their_smallest_node(spark, at_once):
    links = [(9, 4), (4, 7), (7, 2), (5, 5), (11, 10), (10, 11), *((i, i + 1) for i in range(100, 140))]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), at_once)
    assert dict(map(tuple, found.collect())) == {
        **dict.fromkeys([2, 4, 7, 9], 2), **dict.fromkeys([10, 11], 10), **dict.fromkeys(range(100, 141), 100)
    }


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    """A large group of near copies, texts that share long passages, short texts and exact copies."""
    draw, base, passage = random.Random(8), words(20, 120), words(21, 200)
    texts = []
    for i in range(60):
        near = [*base]
        for _ in range(draw.randint(0, 4)):
            near[draw.randrange(len(near))] = f"w{draw.randrange(9)}"
        texts.append(" ".join(near))
        texts.append(" ".join([*words(100 + i, draw.choice([5, 30, 60, 200])), *passage[: draw.choice([40, 200])]]))
        texts.append(" ".join(words(draw.randrange(12), draw.randint(1, 7))))
    sets = []
    for text in texts:
        parts = text.split()
        sets.append({tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))})
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                low, high = sorted([root[i], root[j]])
                root = [low if x == high else x for x in root]
    found = group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows(found)} == {
        i: (len(sets[i]), root[i]) for i in range(len(texts))
    }


def test_parts_of_a_long_conversation_keep_what_replies_answer(spark):
    """Turns made up for the test."""
    turns = [(1, 0, "system", "Be kind."), *((1, i, "ann" if i % 2 else "bob", f"t{i}") for i in range(1, 12))]
    found = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 4, 2)
    parts = {(r["speaker"], r["part"]): r for r in rows(found)}
    assert len(parts) == 6
    last = parts["ann", 2]
    assert [line for line in last["text"].split("<|im_end|>\n") if line][0].endswith("Be kind.")
    assert [f"t{i}<" in last["text"] for i in range(4, 12)] == [False, False, *[True] * 6]
    assert [last["text"][s["start"] : s["end"]] for s in last["learned"]] == ["t9<|im_end|>", "t11<|im_end|>"]
    assert sum(r["n_learned"] for r in parts.values()) == 11


def test_stages_keep_columns_with_any_name(spark, odd_texts):
    names = ["row", "cut", "spans", "spans_of", "document", "content", "text_id", "key"]
    docs = odd_texts.select("doc_id", "text", F.length("text").alias("n_chars"), *(F.lit(name).alias(name) for name in names))
    for stage in (keep_one_of_near_copies, cut_repeated_passages):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {tuple(r[name] for name in names) for r in rows(kept)} == {tuple(names)}
