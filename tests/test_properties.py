"""Properties of the n-gram and model operators on generated sentences."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextword.operators import model as M
from nextword.plans import pipeline as P

WORDS = st.sampled_from(["a", "b", "to", "the", "of", "x"])
SEPARATORS = st.sampled_from([" ", "  ", ", ", "! ", "\t", " 1 ", " - "])


@st.composite
def sentence(draw):
    words = draw(st.lists(WORDS, min_size=0, max_size=12))
    text = ""
    for w in words:
        text += w + draw(SEPARATORS)
    return text, len(words)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sentence(), min_size=1, max_size=30), st.integers(min_value=1, max_value=3), st.integers(1, 3))
def test_model_laws_and_partitioning(spark, generated, threshold, k):
    text = ". ".join(t for t, _ in generated)
    docs = spark.createDataFrame([(text,), (text.upper(),)], "text STRING")
    model = P.build_suggestions(docs, 4, threshold, k)
    again = P.build_suggestions(docs.repartition(3), 4, threshold, k)
    assert sorted(model.collect()) == sorted(again.collect())
    assert model.groupBy("starting_phrase").count().where(F.col("count") > k).count() == 0
    assert model.where(F.col("count") < threshold).count() == 0
    scored = P.build_probability_model(docs, 4, threshold, k)
    assert scored.where((F.col("phrase_count") < F.col("count")) | (F.col("probability") > 1)).count() == 0
    library = P.build_library(docs, 4)
    assert sorted(M.build_model(library, threshold, k).collect()) == sorted(model.collect())
