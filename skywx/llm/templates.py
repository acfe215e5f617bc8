"""Convert texts to templates: word sequences with numbers, names and units replaced by typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.operators.columns import with_pushdown_barrier

# Placeholder codes. Every other word is encoded as the hash of its lowercase form.
NUMBER, NAME, UNIT = 1, 2, 3

# English words for numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
# Singular unit names (length, mass, volume, time, currency, etc.), followed by symbols and irregular plurals.
_UNIT_NAMES = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare "
    "milligram gram kilogram kilo ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon "
    "second minute hour day week month year cent dollar euro rupee peso degree watt volt joule calorie byte"
).split()
_UNIT_SYMBOLS = (
    "mm cm m km inch inches foot feet ft yd mi mg g kg oz lb lbs ml l gal ms s sec min h hr hrs mph kph "
    "usd eur gbp yen yuan percent kw kwh kb mb gb tb"
).split()
UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_SYMBOLS]

# Matches a sequence of letters, or a number including its separators.
_WORD = r"[\p{L}\p{M}]++|[0-9]++(?:[.,:/][0-9]++){0,8}"


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``words`` array and a ``template`` array holding the code of each word.

    Any mixed-case word counts as a name, regardless of position. A unit is recognized only directly after a number.
    """

    def is_number(lowercase: Column) -> Column:
        return ((lowercase >= "0") & (lowercase < ":")) | lowercase.isin(NUMBER_WORDS)

    def encode_word(lowercase: Column, index: Column) -> Column:
        word = F.get("words", index)
        return (
            F.when(is_number(lowercase), NUMBER)
            .when(
                lowercase.isin(UNITS) & is_number(F.lower(F.get("words", index - 1))),
                UNIT,
            )
            .when((word != lowercase) & (word != F.upper(word)), NAME)
            .otherwise(F.xxhash64(lowercase))
        )

    df = with_pushdown_barrier(
        texts, words=F.regexp_extract_all("text", F.lit(_WORD), 0)
    ).drop("text")
    return with_pushdown_barrier(
        df,
        template=F.transform(
            F.transform("words", lambda word: F.lower(word)), encode_word
        ),
    )


def is_slot(code: Column) -> Column:
    """Return whether a template code is a placeholder."""
    return (code >= NUMBER) & (code <= UNIT)
