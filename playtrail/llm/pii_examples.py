"""Synthetic annotated training data for PII detection, since real PII cannot be shared.

Each text is a generated value surrounded by random words, often preceded by a context cue. About
half of the values imitate PII. The rest are hard negatives, such as order numbers and dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    get,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from playtrail.llm.pii_candidates import iban_remainder, luhn_remainder
from playtrail.llm.rows import once, record
from playtrail.sources.scratch import materialize

# Each template placeholder is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": "0123456789",
    "%": "23456789",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "0123456789abcdef",
}
# Placeholders for the check digits of card numbers and IBANs.
_LUHN_DIGIT, _IBAN_DIGITS = "!", "~~"

# (PII kind or None for negatives, pipe-separated cues, pipe-separated value templates)
_TEMPLATES = (
    (
        "email",
        "||mail |contact: |write to ",
        "?????@????.com|???.??##@?????.??.uk|????? [at] ???? [dot] org|???.????(at)??????.??",
    ),
    (
        "email",
        "mail |contact: |email |write to ",
        "????? at ?????? dot com|???? at ????? dot ??|?? at ??????? [dot] org|???? at ?????(dot)??"
        "|????.??? at ?????.com|??????## at ???????.??",
    ),
    (
        "ip",
        "||from |client |IP: |server at |node at ",
        "1##.%#.#.%#|%#.1##.1##.#|2001:&&&:&&&&::&&&&|2&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&:&&&&",
    ),
    (
        "card",
        "||card |Visa |pay with ",
        "4##############!|5##############!|4###########!|4### #### #### ###!|5###-####-####-###!"
        "|4###.####.####.###!|37## ###### ####!",
    ),
    (
        "phone",
        "|||call |phone: |Tel. |fax ",
        "(%##) %##-####|%##-%##-####|%##.%##.####|+1 (%##) %##-####|1-%##-%##-####"
        "|+4# ## #### ####|0% ## ## ## ##|0%# #### ####",
    ),
    (
        "phone",
        "call |phone: |Tel. |mobile ",
        "%##%######|%## %## ####|0%## #######|0%#/#######",
    ),
    ("ssn", "|SSN |social security number ", "%##-##-####|0##-##-####|1##-##-####"),
    ("ssn", "SSN |ssn: |social security number ", "%########|1## ## ####"),
    (
        "iban",
        "||IBAN |account: ",
        "DE~~##################|DE~~ #### #### #### #### ##|GB~~ ^^^^ #### #### #### ##"
        "|NL~~^^^^##########|FR~~ #### #### #### #### #### ###",
    ),
    (
        None,
        "||time |total |id=|$",
        "1#########|%#########|#########|1############|#########.##",
    ),
    (
        None,
        "||tracking |ISBN ",
        "9###############|978##########|1#################|7### #### ####",
    ),
    (
        None,
        "order |invoice no. |serial |ref: |SKU ",
        "%##-%##-####|%##-##-####|%##%######",
    ),
    (None, "order |part |ticket |batch ", "####-####-####|0###-####|################"),
    (
        None,
        "|||version |price ",
        "0#.0#.20##|0#/1#/19##|20##-0#-0#|0.###|0.#####|+#.##|0#-##",
    ),
    (None, "|||time |MAC ", "1#:%#:0#|0#:1#:%#|&&:&&:&&:&&:&&:&&|20## 20## 20## 20##"),
    (
        None,
        "||model |code ",
        "^^##^^##^^####|^^############|^^-%##-%##-####-^|1 0## ### ###",
    ),
    (None, "||look |is ", "???? at the dot ???|????? at ??? dot ?????|?? at a dot ??"),
    (
        None,
        "||look |is ",
        "????????? at ???????.com|???? at ???.?????.org|???? at ?????.??",
    ),
    (None, "||call |mail |pay ", "?? at 1#.##|????? at #.##|???? at #.##pm"),
)
_PREFIX_TEMPLATES = "|??? ????? |^???? ?? ???????, |???? ???.\n|?? ????? ??? ("
_SUFFIX_TEMPLATES = "| ??? ?????|. ^??? ??|, ?????|\n^????|) ???"


def _salted_id_hash(*salts: Column | str) -> Column:
    return xxhash64("id", *map(lit, salts))


def _random_choice(choices: Column, salt: str) -> Column:
    return get(choices, pmod(_salted_id_hash(salt), size(choices)).cast("int"))


def _fill_template(templates: Column, salt: str) -> Column:
    """Pick one of the templates and fill its placeholders with random characters."""
    alphabets = create_map(*(lit(text) for pair in _ALPHABETS.items() for text in pair))

    def fill_placeholder(character: Column, position: Column) -> Column:
        alphabet = coalesce(alphabets[character], character)
        index = pmod(_salted_id_hash(salt, position), length(alphabet)).cast("int")
        return substr(alphabet, index + 1, lit(1))

    template = _random_choice(split(templates, r"\|"), salt)
    return array_join(
        transform(regexp_extract_all(template, lit("(?s)."), 0), fill_placeholder), ""
    )


def _with_check_digits(value: Column) -> Column:
    zeroed = translate(value, _LUHN_DIGIT + _IBAN_DIGITS[0], "00")
    luhn = ((10 - luhn_remainder(zeroed)) % 10).cast("string")
    iban = format_string("%02d", 98 - iban_remainder(zeroed))
    return replace(replace(value, lit(_LUHN_DIGIT), luhn), lit(_IBAN_DIGITS), iban)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, first_id: int = 0
) -> DataFrame:
    """Generate `doc_id`, `text` and `spans` rows for `fit_detector`, deterministic per id."""
    templates = [
        record(
            kind=lit(kind).cast("string"), cues=lit(cues), forms=lit(value_templates)
        )
        for kind, cues, value_templates in _TEMPLATES
    ]
    examples = spark.range(first_id, first_id + count)
    examples = examples.select(
        "id", once(_random_choice(array(*templates), "recipe")).alias("recipe")
    )
    cue = _random_choice(split("recipe.cues", r"\|"), "cue")
    segments = examples.select(
        "id",
        "recipe.kind",
        concat(_fill_template(lit(_PREFIX_TEMPLATES), "opening"), cue).alias("lead"),
        _fill_template(col("recipe.forms"), "value").alias("value"),
        _fill_template(lit(_SUFFIX_TEMPLATES), "ending").alias("ending"),
    )
    start = length("lead")
    span = record(kind=col("kind"), start=start, end=start + length("value"))
    return materialize(segments, "surrogates").select(
        col("id").alias("doc_id"),
        concat("lead", _with_check_digits(col("value")), "ending").alias("text"),
        array_compact(array(when(isnotnull("kind"), span))).alias("spans"),
    )
