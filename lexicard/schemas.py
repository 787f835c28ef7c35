"""Schemas of the catalogue's tables.

Column names keep the camel case of the card API: Spark matches JSON keys
case-sensitively, so ``imageUrl`` must stay ``imageUrl`` for a JSON scan to
find it.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_STRINGS = T.ArrayType(T.StringType())

LEGALITY = T.StructType([
    T.StructField("format", _S),
    T.StructField("legality", _S),
])

# The 25 data columns of a card record, in table order.
CARD_FIELDS = [
    T.StructField("id", _S),
    T.StructField("name", _S),
    T.StructField("manaCost", _S),
    T.StructField("cmc", T.FloatType()),
    T.StructField("colors", _STRINGS),
    T.StructField("colorIdentity", _STRINGS),
    T.StructField("type", _S),
    T.StructField("types", _STRINGS),
    T.StructField("subtypes", _STRINGS),
    T.StructField("rarity", _S),
    T.StructField("setName", _S),
    T.StructField("text", _S),
    T.StructField("flavor", _S),
    T.StructField("artist", _S),
    T.StructField("power", _S),
    T.StructField("toughness", _S),
    T.StructField("layout", _S),
    T.StructField("multiverseid", _S),
    T.StructField("imageUrl", _S),
    T.StructField("variations", _STRINGS),
    T.StructField("printings", _STRINGS),
    T.StructField("originalText", _S),
    T.StructField("originalType", _S),
    T.StructField("legalities", T.ArrayType(LEGALITY)),
    T.StructField("names", _STRINGS),
]
CARD_COLUMNS = [f.name for f in CARD_FIELDS]

# The seven fields a translation carries inside its card's foreignNames array.
TRANSLATION_FIELDS = [
    T.StructField(name, _S)
    for name in ("name", "text", "type", "flavor", "imageUrl", "language", "multiverseid")
]
TRANSLATION_COLUMNS = [f.name for f in TRANSLATION_FIELDS] + ["cardid"]

PARTITION_FIELDS = [
    T.StructField("partition_year", T.IntegerType()),
    T.StructField("partition_month", T.IntegerType()),
    T.StructField("partition_day", T.IntegerType()),
]
PARTITION_COLUMNS = [f.name for f in PARTITION_FIELDS]

# A card as stored in a snapshot (without its date).
CARDS = T.StructType(CARD_FIELDS)
# A translation as stored in a snapshot (without its date).
TRANSLATIONS = T.StructType(TRANSLATION_FIELDS + [T.StructField("cardid", _S)])

CARD_SNAPSHOT = T.StructType(CARD_FIELDS + PARTITION_FIELDS)
TRANSLATION_SNAPSHOT = T.StructType(list(TRANSLATIONS.fields) + PARTITION_FIELDS)

# A card element of an API page: the card fields plus its nested translations.
PAGE_CARD = T.StructType(CARD_FIELDS + [
    T.StructField("foreignNames", T.ArrayType(T.StructType(TRANSLATION_FIELDS))),
])
# A whole page body: ``{"cards": [...]}``.
PAGE = T.StructType([T.StructField("cards", T.ArrayType(PAGE_CARD))])

# The localized catalogue and the serving table share these three columns.
CATALOGUE = T.StructType([
    T.StructField("name", _S),
    T.StructField("multiverseid", _S),
    T.StructField("imageUrl", _S),
])
CATALOGUE_COLUMNS = [f.name for f in CATALOGUE.fields]

# Column widths of the serving table, in characters.
SERVING_WIDTHS = {"name": 60, "multiverseid": 10, "imageUrl": 150}
