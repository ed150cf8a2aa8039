"""Fitted models on held-out rows, and on rows that are odd."""

import numpy as np
import pyarrow as pa
import pytest

from aisle.llm import extraction, language, toxicity
from aisle.sources.tables import read_table
from corpus_pipeline import keep_known_languages


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None), (2, ""), (3, "12 345 !?"), (4, "— …"), (None, "the of and"), (5, "日本"), (5, "日本")]
    return spark.createDataFrame([(*r, "x", 1.0) for r in rows], "doc_id long, text string, lang_pred string, score double")


def test_held_out_languages(spark, root, odd):
    documents = read_table(spark, root, "documents")
    right = language.document_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out")
    found = right.select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    field = language.fit_languages(documents.limit(300))
    named = {(r.doc_id, r.lang_pred == "und") for r in language.identify_languages(odd, field).collect()}
    assert named == {(1, True), (2, True), (3, True), (4, True), (None, False), (5, False)}
    assert language.with_languages(odd, field).where("row.lang_pred = 'x'").count() == 7
    empty = language.fit_languages(odd.withColumn("lang", odd["lang_pred"]).where("false"))
    assert {r.lang_pred for r in language.identify_languages(odd, empty).collect()} == {"und"}


def test_short_rare_and_unspaced_languages_are_learned(spark):
    rng = np.random.default_rng(5)
    words = {"one": "aba bab abba baba".split(), "two": "xyx yxy xyyx yxyx".split(), "zh": list("山水火木人口"), "ja": list("のはをにたる")}
    rows = []
    for k in range(1000):  # made-up texts: "two" is rare and short, "zh" and "ja" have no spaces
        lang = "two" if k % 50 == 0 else ("one", "one", "one", "zh", "ja")[k % 5]
        rows.append((k, ("" if lang in ("zh", "ja") else " ").join(rng.choice(words[lang], 6 if lang == "two" else 60)), lang))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    field = language.fit_languages(documents, limit=200)
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(documents, field).collect()}
    assert np.mean([found[k] == lang for k, _, lang in rows]) > 0.99
    assert all(found[k] == "two" for k, _, lang in rows if lang == "two")


def test_texts_stay_where_no_language_is_known(spark, odd):
    unnamed = odd.selectExpr("*", "cast(null as string) as lang")
    kept = keep_known_languages(spark, unnamed, "").collect()
    assert sorted(r.text for r in kept) == ["the of and", "日本", "日本"]


def test_code_switched_words_are_told_apart():
    texts = pa.array(["aba bab abba baba " * 30, "xyx yxy xyyx yxyx " * 30] * 40)
    field = language.fit_field(texts, ["one", "two"] * 40)
    mixed = pa.array(["aba bab abba baba " * 10 + "xyx yxy xyyx yxyx " * 30])
    words = language.split_words(mixed, 0, 1, language.NO_LETTER)
    share = field.shares(language.word_features(words), words.first)[0]
    assert abs(share[0] - 0.25) < 0.03


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(2)
    field = language.LanguageField(["a", "b"], rng.normal(size=(1 << 17, 2)).astype(np.float32), rng.normal(size=(2, 2)))
    features = rng.integers(0, 1 << 17, (5, 8)).astype(np.int32)
    emitted, total, share = field.emissions(features), 0.0, np.zeros(2)
    for code in range(32):
        path = [code >> k & 1 for k in range(5)]
        weight = np.prod([emitted[k, p] for k, p in enumerate(path)]) * np.exp(sum(field.transitions[a, b] for a, b in zip(path, path[1:])))
        total, share = total + weight, share + weight * np.bincount(path, minlength=2) / 5
    assert np.allclose(field.shares(features, np.array([0, 5]))[0], share / total, atol=1e-4)


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up labelled texts: toxic ones hold one of two invented insults."""
    rng = np.random.default_rng(3)
    plain = "the garden grows green plants under warm sunlight while people walk along quiet roads".split()
    rows = []
    for k in range(600):
        text = list(rng.choice(plain, 30))
        if k % 5 == 0:
            text[int(rng.integers(30))] = ("grumblefop", "snorkwit")[k % 2]
        rows.append((k, " ".join(text), int(k % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguised_insults_are_restored_and_scored(spark, insults, odd):
    model = toxicity.fit_toxicity(insults.drop("toxic"), insults.select("doc_id", "toxic"))
    quiet = "people walk along quiet roads"
    written = ["grumblefop", "gr0mblefop grumbl3fop", "snorkw1t", "s n o r k w i t", "snooooorkwit", "$norkwit", "", "gr33n plants", "w a l k", "MP3 h2o 2024!!"]
    texts = pa.array([f"{quiet} {word} {quiet}" for word in written])
    scores = model.scores(texts, 0, len(texts), {})
    assert (scores >= 0.5).tolist() == [True] * 6 + [False] * 4
    scored = toxicity.score_toxicity(odd, model).collect()
    assert len(scored) == 7 and all(0 <= r.score < 0.5 for r in scored)
    none = toxicity.fit_toxicity(insults, insults.where("false"))
    assert {round(r.score, 3) for r in toxicity.score_toxicity(odd, none).collect()} == {0.1}
    few = toxicity.fit_toxicity(insults, insults.where("doc_id < 20"))  # four toxic texts: no stem is in six
    assert all(r.score < 0.2 for r in toxicity.score_toxicity(odd, few).collect())


def test_rare_insults_are_learned_from_a_small_sample(spark, insults):
    rare = insults.where("toxic = 0 or doc_id < 100")  # 20 of 500
    model = toxicity.fit_toxicity(rare, rare, limit=200)
    scores = model.scores(pa.array(["people walk snorkwit along", "people walk along"]), 0, 2, {})
    assert scores[0] >= 0.5 > scores[1]


def test_held_out_toxicity(spark, root):
    labels = read_table(spark, root, "labels")
    scored = toxicity.document_toxicity(read_table(spark, root, "documents"), labels)
    english = read_table(spark, root, "documents").where("lang = 'en'").select("doc_id")
    rows = scored.where("held_out").join(labels, "doc_id").join(english, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9


def test_main_text_of_pages(spark, root, odd):
    pages = read_table(spark, root, "pages")
    found = {r.page_id: r for r in extraction.page_texts(pages).collect()}
    right = 0
    for row in pages.collect():
        page = extraction.read_page(row.html or "")
        article = [t for t, path in zip(page.texts, page.paths, strict=True) if any(e.startswith("article") for e in path)]
        right += found[row.page_id].text == "\n\n".join(article)
        assert found[row.page_id].n_chars == len(found[row.page_id].text)
    assert right >= 0.98 * pages.count()
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<p>a &lt;b&gt;\n&amp; c<!-- no --><script>no</script>"), (3, "u", "<<<>><a <b")]
    odd_pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert extraction.extract_main_text(odd_pages, extraction.BlockLabeller.fresh()).count() == 4
    assert extraction.page_texts(odd_pages.where("false")).count() == 0


def test_pages_without_article_elements_train_the_network():
    rng = np.random.default_rng(6)
    some = "the garden grows green plants under warm sunlight while people walk along quiet roads".split()
    sources, stories = [], []
    for _ in range(60):
        story = [" ".join(rng.choice(some, 40)) for _ in range(4)]
        menu = "".join(f'<li><a href="/">{word}</a></li>' for word in rng.choice(some, 4))
        body = "".join(f"<p>{text}</p>" for text in story)
        page = f'<div class="menu">{menu}</div><div class="post-content">{body}</div><div class="footer"><p>all rights</p></div>'
        sources.append(f"<html><head><title>site</title></head><body>{page}</body></html>")
        stories.append(story)
    found = extraction.fit_labeller(sources).main_text(sources)
    assert np.mean([a == b for a, b in zip(found, stories, strict=True)]) > 0.9


def test_blocks_of_a_page():
    page = extraction.read_page("<div class='x'><h1>A&nbsp; b</h1><p>one <b>two</b>\n three<br>four<p>five</div><style>no</style><li><a href='/'>six</a>")
    assert page.texts == ["A b", "one two three four", "five", "six"]
    assert page.linked == [0, 0, 0, 3]


def test_slopes_match_small_changes():
    pages = [extraction.read_page("<article><p>one two</p><p>three</p></article><nav>four</nav>"), extraction.read_page("<p>five")]
    model, wanted = extraction.BlockLabeller.fresh(), np.array([1, 1, 0, 1], dtype=np.float32)
    for name in ("path", "rest", "state", "out"):
        setattr(model, name, getattr(model, name).astype(np.float64))

    def loss():
        chance = model.run(pages)
        return -np.mean(wanted * np.log(chance) + (1 - wanted) * np.log(1 - chance))

    for weight, slope in zip((model.path, model.rest, model.state, model.out), model.slopes(pages, wanted), strict=True):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[place] += 1e-3
        up = loss()
        weight[place] -= 2e-3
        assert np.isclose((up - loss()) / 2e-3, slope[place], rtol=0.05, atol=1e-5)
        weight[place] += 1e-3
