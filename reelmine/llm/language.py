"""Language identification by rank-order profiles of n-grams (Cavnar and Trenkle, 1994)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.kernels import profiles as kernel
from reelmine.llm.kernels.profiles import UNDETERMINED, LanguageProfiles
from reelmine.llm.text import sanitize_text, add_udf_fields
from reelmine.plans.ordering import top_per_group


def learn_profiles(
    docs: DataFrame, size: int = 1_000, max_languages: int = 256
) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams per `lang`, using the full `text` of each labeled row.

    Ties are broken by code point. The profiles are broadcast, so more than `max_languages` labels
    raise a ValueError. Duplicate rows are all counted, and a label whose texts contain no letters
    gets no profile.
    """
    ngram_counts = (
        docs.where("lang IS NOT NULL")
        .select(F.expr("string(lang) AS lang"), sanitize_text("text").alias("text"))
        .mapInArrow(kernel.count_by_language, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_per_group(ngram_counts, ["lang"], [F.desc("count"), "gram"], size)
    top_ngrams = ranked.limit(max_languages * size + 1).toArrow()
    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"the documents have more than {max_languages} different languages"
        )
    ngrams, ngram_idx = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(ngrams)), size, np.min_scalar_type(size))
    ranks[language_idx, ngram_idx] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int = 300
) -> DataFrame:
    """Predict the language of each full `text`, adding `lang_pred` and a `score` from 0 to 1.

    The distance to a profile is the sum of rank differences over the text's `document_size` most
    frequent n-grams. A missing n-gram incurs a penalty equal to the profile size. The score is 1
    for identical ranks and 0 for no shared n-grams. Ties go to the first language by name.

    Null texts and texts without letters get `und` with score 0, as do all texts if there are no
    profiles. All rows and other columns are preserved; existing `lang_pred` and `score` columns are
    overwritten. Each text must fit in one worker's memory. Empty input produces empty output.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(tuple(profiles))
    document_size = min(document_size, profiles.size)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language_udf(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel.predict_languages(
            texts, LanguageProfiles(*broadcast_profiles.value), document_size
        )

    return add_udf_fields(docs, predict_language_udf, sanitize_text("text"))


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.45
) -> DataFrame:
    """Return the unmodified rows whose text scores at least `min_score` for a known language.

    Hash strings and other languages in the same script share enough letters to score up to
    about 0.4.
    """
    wrapped = docs.select("text", F.struct("*").alias("document"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return (
        identify_languages(wrapped, profiles).where(is_identified).select("document.*")
    )
