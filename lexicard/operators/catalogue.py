"""The localized catalogue: cards joined to their translations.

This is the job's central computation. Each card row of a snapshot date
meets each translation row of the same date whose ``cardid`` equals the
card's ``id`` (an inner equi-join: repeats multiply, unmatched rows and
NULL keys drop out). The catalogue keeps the card's English ``name`` and
``multiverseid`` and the translation's ``imageUrl``.

Filters on the translation side (language, image present) are applied
before the join, so they reach the scan and shrink the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicard.operators.skew import skew_join


def has_image(url: Column | str = "imageUrl") -> Column:
    """An image address is present when it is neither NULL nor ''."""
    u = F.col(url) if isinstance(url, str) else url
    return u.isNotNull() & (u != "")


def in_language(language: str, col: str = "language") -> Column:
    """Exact, case-sensitive language match: 'german' and 'German ' differ."""
    return F.col(col) == F.lit(language)


def pair_translations(cards: DataFrame, translations: DataFrame, *,
                      card_columns: list[str], translation_columns: dict[str, str],
                      translation_filter: Column | None = None,
                      extra_keys: list[str] | None = None,
                      hot: list | None = None, skew_share: float = 0.01) -> DataFrame:
    """Inner join of card rows to translation rows on ``id = cardid``.

    ``card_columns`` are kept under their names; ``translation_columns`` maps
    a translation column to its output name. ``extra_keys`` are further
    equality keys present on both sides (the snapshot date, when several
    dates are joined at once: a card of one date never meets a translation
    of another). A card id holding a large share of the translations is
    split over several tasks (see ``skew_join``); ``hot`` names such ids
    when they are known.
    """
    extra_keys = extra_keys or []
    t = translations
    if translation_filter is not None:
        t = t.where(translation_filter)
    t = t.where(F.col("cardid").isNotNull()).select(
        F.col("cardid").alias("_t_cardid"),
        *[F.col(k).alias(f"_t_{k}") for k in extra_keys],
        *[F.col(src).alias(dst) for src, dst in translation_columns.items()])
    c = cards.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_c_id"),
        *[F.col(k).alias(f"_c_{k}") for k in extra_keys],
        *[F.col(name) for name in card_columns])
    cond = F.col("_t_cardid") == F.col("_c_id")
    for k in extra_keys:
        cond = cond & (F.col(f"_t_{k}") == F.col(f"_c_{k}"))
    joined = skew_join(t, c, cond, big_key="_t_cardid", small_key="_c_id", hot=hot,
                       min_share=skew_share)
    return joined.select(
        *[F.col(f"_c_{k}").alias(k) for k in extra_keys],
        *[F.col(name) for name in card_columns],
        *[F.col(dst) for dst in translation_columns.values()])


def localize(cards: DataFrame, translations: DataFrame, language: str | None = "German",
             require_image: bool = True, *, with_language: bool = False,
             extra_keys: list[str] | None = None, hot: list | None = None) -> DataFrame:
    """English name and id of each card with the image of its translation.

    ``language=None`` keeps every non-NULL language (as stored, so 'German'
    and 'german' are different languages) and adds a ``language`` column.
    ``require_image=False`` keeps translations without an image. ``hot``
    names card ids known to carry a large share of translations; their rows
    are salted over several tasks.
    """
    cond = F.lit(True)
    if language is None:
        cond = cond & F.col("language").isNotNull()
        with_language = True
    else:
        cond = cond & in_language(language)
    if require_image:
        cond = cond & has_image("imageUrl")
    tcols = {"imageUrl": "imageUrl"}
    if with_language:
        tcols = {"language": "language", "imageUrl": "imageUrl"}
    out = pair_translations(cards, translations, card_columns=["name", "multiverseid"],
                            translation_columns=tcols, translation_filter=cond,
                            extra_keys=extra_keys, hot=hot)
    if with_language:
        return out.select(*(extra_keys or []), "language", "name", "multiverseid", "imageUrl")
    return out


def blank_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn NULL into '' in the given string columns, as the CSV and serving table store it."""
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in columns else F.col(c)
                       for c in df.columns])
