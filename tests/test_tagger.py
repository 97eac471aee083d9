"""The trained name tagger on names that its dictionary lacks."""

from pyspark.sql import functions as F

from newsmeter.operators import model, tagger
from newsmeter.plans import jobs
from newsmeter.sources.tables import Tables


def test_labels_turn_forms_into_dictionary_forms():
    for form, normal in [("Захара Киселина", "Захар Киселин"), ("Агнии", "Агния"), ("Банком «Лу»", "Банк «Лу»"), ("ТАСС", "ТАСС")]:
        assert tagger.apply_label(form.split(" "), tagger.label(form, normal, "X")) == (normal, "X")
    assert tagger.label("Две Половины", "Одна", "X") is None


def test_runs_of_name_like_words():
    text = "<p>Глава ТАСС Иван Петров-Водкин и «Дом у реки», А. Ранее  Он</p>"
    assert [(words, starts) for _, words, starts in tagger.runs(text)] == [
        (["Глава", "ТАСС", "Иван", "Петров-Водкин"], True), (["«Дом у реки»"], False), (["А"], False), (["Ранее"], True), (["Он"], False)]


def test_names_missing_from_the_dictionary(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.01")
    batch = jobs.snapshot_batch(spark, f"{data_dir}/sf0.01")
    held_out = F.crc32(F.col("normal").cast("binary")) % 5 == 0
    given = tables.name_forms.where(~held_out)
    factory = jobs.trained_tagger(batch.texts, given)
    listed = {tuple(r) for r in tables.name_forms.collect()}
    wanted = {r.form for r in batch.spans.select("form").distinct().join(given, "form", "left_anti").collect()}
    proposed = tagger.propose_name_forms(batch.texts, given, factory).collect()
    right = {r.form for r in proposed if (r.form, r.normal, r.entity_type) in listed and r.form in wanted}
    assert len({r.form for r in proposed}) == len(proposed)
    assert len(right) > 0.9 * len(wanted) and len(right) > 0.9 * len(proposed)
    texts = [r.text for r in batch.texts.collect()]
    for r in proposed[:20]:
        assert r["items"] == sum(any(not (t[i - 1:i].isalnum() or t[i + len(r.form):][:1].isalnum()) for i in range(len(t)) if t.startswith(r.form, i)) for t in texts)

    # The names of whole items: the trained tagger against the pattern of capital letters.
    truth = batch.entities.select("file_name", "item_pos", "entity_nm", "entity_type")
    key = truth.columns
    score = {}
    for name, made in {"trained": factory, "pattern": model.CapitalisedSpanTagger}.items():
        found = model.model_entities(batch.texts, made).select(*key)
        both = found.join(truth, key).count()
        score[name] = 2 * both / (found.count() + truth.count())
    assert score["trained"] > 0.9 > score["pattern"]
