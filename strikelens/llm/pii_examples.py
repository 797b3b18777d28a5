"""Synthetic sentences with PII and hard negatives, for training when no labels are available.

Every value is randomly generated from a template; no real personal data is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    replace,
    size,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from strikelens.llm.columns import bind_once, typed_literal
from strikelens.llm.pii_candidates import is_card_number

# The alphabet for each template placeholder. A trailing "?" is replaced by the Luhn check digit.
_PLACEHOLDER_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
}


def _expand_cues(phrases: str) -> list[str]:
    """Combine each of the pipe-delimited ``phrases`` with each common separator."""
    separators = (" ", " ", ": ", " : ", " ~~~ ", " ~~~~~~ ~~ ")
    return [
        phrase + separator for phrase in phrases.split("|") for separator in separators
    ]


_NO_CUE = ["", "", "see ", "and: "]
_NON_PII_CUES = _expand_cues(
    "order|invoice no.|serial number|tracking id|ref|part|total|Bestellnummer|Rechnung|commande"
    "|facture|pedido"
)
_PHONE_CUES = _expand_cues(
    "phone|Tel.|call me on|mobile|fax|téléphone|Telefon|Handy|appelle|móvil|llama"
)
_BIRTH_CUES = _expand_cues(
    "born|born on|date of birth|DOB|geboren am|Geburtstag|né le|nacido el"
)
_PASSWORD_LABELS = [
    "password: ",
    "pwd=",
    'Password = "',
    "Passwort: ",
    "contraseña: ",
    "PIN: ",
]
_PASSWORD_CLAUSES = ["password is ", "Kennwort ist ", "mot de passe est ", "clave es "]
_FIRST_PERSON_PASSWORD_CUES = [
    "my password is ",
    "mein Passwort lautet ",
    "mon mdp est ",
    "mi clave es ",
]
_PASSWORD_FORMATS = [
    "^~~~~~##",
    "*********#",
    "~~~~#!~~^",
    "~~~~~~#",
    "####",
    "^~~~~~_####",
    "~~~-~~~~",
]
_WORD_FORMATS = ["~" * length for length in range(4, 13)]
_LONG_NUMBER_FORMATS = [
    "################",
    "#### #### #### ####",
    "####-####-####-####",
]
_PLAIN_NUMBER_FORMATS = [
    first + "#" * count for first in "1258" for count in range(6, 11)
]
_AMOUNT_FORMATS = [
    "3## ### ###",
    "6## ### ###",
    "4# ### ###",
    "7 ### ###",
    "2.###.###",
    "5#.###.###",
]
_PHONE_FORMATS = [
    *(
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "(02#) #### ####",
        "01## ### ####",
    ),
    *(
        "04 ## ## ## ##",
        "05.##.##.##.##",
        "07### ######",
        "06# / ### ## ##",
        "03##-#######",
    ),
]
_DATE_FORMATS = [
    *("19##-0#-1#", "20##-1#-2#", "1#.0#.19##", "#/2#/19##", "0#/1#/##", "2#-0#-20##"),
    *(
        "1# June 19##",
        "January #, 20##",
        "#th of Sept. 19##",
        "2#. Juli 19##",
        "# avril 20##",
    ),
    *("1# de enero de 19##", "0#.0#.20##", "0#/0#/19##"),
]
_NATIONAL_ID_FORMATS = [
    *(
        "###-##-####",
        "#########",
        "### ## ####",
        "^^ ## ## ## A",
        "^^######B",
        "## ### ### ###",
    ),
    *(
        "###########",
        "1 ## ## ## ### ### ##",
        "########^",
        "^#######^",
        "^########",
        "##^^#####",
    ),
]
_ADDRESS_FORMATS = [
    *(
        "### ^~~~~ Street",
        "## ^~~~~~ ^~~~ Road",
        "#### ^~~~~~~ Ave",
        "# ^~~~ Ln",
        "## ^~~ Way",
    ),
    *("^~~~~~~strasse ##", "^~~~~~~~~ Platz #", "^~~~~gasse #b", "^~~~-^~~~~-Str. ###"),
    *(
        "## rue du ^~~~~~",
        "#, quai ^~~~ ^~~~~~",
        "Calle ^~~~~~ ##",
        "plaza de ^~~~~~, #",
    ),
]
_HEX_CODE_FORMATS = [
    "%" * 24,
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
]
_PATH_FORMATS = [
    *("~~~/20##/0#/~~~~~~-~~~~-~~~~~", "~~~~~~_~~~~~~~_~~~~_v#", "~" * 22 + "#"),
    *(
        "^~~~~~~-^~~~~-20##-~~~~~~.~~~",
        "IMG_20######_######_~~~.jpg",
        "/~~~/~~~~~#/~~~~/~~~~~~~",
    ),
    *(
        "https://~~~~.example/~~~~~/###/~~~~-~~~~~~",
        "http://~~~.example/~/" + "*" * 20 + "#",
    ),
]

# Each spec is (PII kind or None for hard negatives, preceding cues, value templates). Text after
# a "|" in a template is trailing context, not part of the value.
_EXAMPLE_SPECS = [
    (
        "email_like",
        [*_NO_CUE, "mail: ", "contact ", "write to "],
        [
            "~~~~.~~~~~@~~~~~~.example",
            "é~~ü~.##@~~~~#.example.com",
            "~~.##@~~~~.example.org",
            "~~~ñ~~~~~~~~~~@~~ö~~.example",
            "~~~~~ [at] ~~~~~~ [dot] example",
            "~~~~##(at)~~~~~.example",
            "~~~~~~ at ~~~~~ dot example",
            "~~~~ punkt ~~~~~ at ~~~ punkt example",
            "~~~~~ arroba ~~~~~~~ punto example",
        ],
    ),
    (
        "email_like",
        _expand_cues("email|E-Mail|courriel|correo"),
        ["~~~~## at ~~~~~.example"],
    ),
    (
        None,
        [*_NO_CUE, "install "],
        ["~~~~~@#.##.#", "~~~~-~~~@##.#.#", "~~~~~~ at ~~~~~.example"],
    ),
    (
        "ipv6",
        [*_NO_CUE, "from ip ", "client ", "host: "],
        [
            "2001:db8:%%%%:%%%%:%%%:%%%%:%%:%%%%",
            "2001:db8::%%%%:%%%",
            "fe80::%%%%:%%%%:%%%%:%%%%",
        ],
    ),
    (
        None,
        [*_NO_CUE, "at ", "host up "],
        ["1#:##:##", "#:##:##", "##:##:##:##", "::add", "#:#:#"],
    ),
    (
        "card_like",
        [*_NO_CUE, "card ", "visa: "],
        [
            "4##############?",
            "5### #### #### ###?",
            "4###.####.####.###?",
            "5###-####-####-###?",
        ],
    ),
    (
        "card_like",
        _expand_cues("card|Visa|Karte|carte|tarjeta"),
        [*_LONG_NUMBER_FORMATS, "3### ###### #####"],
    ),
    (
        None,
        _NON_PII_CUES,
        _LONG_NUMBER_FORMATS
        + _PHONE_FORMATS
        + ["978-#-###-#####-#", "####-######", "##-###-#####"],
    ),
    (None, _NON_PII_CUES, _PHONE_FORMATS + _NATIONAL_ID_FORMATS),
    (None, _NO_CUE, _LONG_NUMBER_FORMATS + ["19## 19## 20## 20##"]),
    ("phone_like", _NO_CUE, _PHONE_FORMATS),
    (
        "phone_like",
        _PHONE_CUES,
        _PHONE_FORMATS + ["###-####", "0## #######", "0###/######"],
    ),
    (
        "phone_like",
        _PHONE_CUES,
        _PLAIN_NUMBER_FORMATS + 4 * ["6## ### ###", "9# ### ## ##", "0#########"],
    ),
    (
        None,
        _NON_PII_CUES,
        _PLAIN_NUMBER_FORMATS + _AMOUNT_FORMATS + ["#####.##", "#.#######"],
    ),
    (
        None,
        _NO_CUE,
        _PLAIN_NUMBER_FORMATS
        + _AMOUNT_FORMATS
        + ["#####.##", "#.#######", "^^######", "^#^#^###"],
    ),
    (
        None,
        _NO_CUE + _PHONE_CUES,
        [f"{n}| {unit}" for n in _AMOUNT_FORMATS for unit in ("€", "km")],
    ),
    (
        None,
        _NO_CUE,
        ["19##-20##", "# ## # ### ##", "1##.##.#.1##", "##.1##.1##.##", "19## - 19##"],
    ),
    (
        None,
        _NO_CUE,
        ["# " * 9, "## " * 12, "### " * 8, "#.# ##.# " * 5, "#" * 22, "#" * 90],
    ),
    ("national_id", _NO_CUE, ["###-##-####"]),
    (
        "national_id",
        _expand_cues(
            "SSN|social security number|tax id|passport no.|Ausweis|Steuernummer|NIR|DNI"
        ),
        _NATIONAL_ID_FORMATS,
    ),
    (
        "iban",
        [*_NO_CUE, "IBAN: ", "account ", "Konto "],
        [
            *(
                "DE## #### #### #### #### ##",
                "GB##^^^^##############",
                "NL## ^^^^ #### #### ##",
            ),
            *("ES## #### #### #### #### ####", "FR## #### #### #### #### #^## ###"),
        ],
    ),
    (
        None,
        _NO_CUE + _NON_PII_CUES[::6],
        ["^^##^#^^^#^^", "^^##########", "^^## ^^^^ ^^^^"],
    ),
    (
        "secret",
        [
            'token = "',
            "api_key: ",
            "secret='",
            "Authorization: Bearer ",
            "the key is ",
            "KEY=",
        ],
        _HEX_CODE_FORMATS
        + ["*" * 23 + "#", "#" + "*" * 39, "*" * 30 + "#/+*********=="],
    ),
    (
        "secret",
        _NO_CUE,
        ["~~~_#" + "*" * 35, "~~-#" + "*" * 47, "^^^^#^^^^^#^^^^^^#^^"],
    ),
    (
        None,
        [*_NO_CUE, "commit ", "sha256: ", 'checksum = "', "request id "],
        _HEX_CODE_FORMATS,
    ),
    (None, _NO_CUE, _PATH_FORMATS),
    (
        "password",
        _PASSWORD_LABELS + _PASSWORD_CLAUSES + _FIRST_PERSON_PASSWORD_CUES,
        _PASSWORD_FORMATS,
    ),
    ("password", _PASSWORD_LABELS + _FIRST_PERSON_PASSWORD_CUES, _WORD_FORMATS[2:]),
    (None, _PASSWORD_CLAUSES, _WORD_FORMATS),
    ("birth_date", _BIRTH_CUES, _DATE_FORMATS),
    (
        "birth_date",
        ["am ", "~~~~~ am "],
        [f"{date}| ~~ ^~~~ geboren" for date in _DATE_FORMATS],
    ),
    (
        None,
        [*_NO_CUE, "on ", "date: ", "updated ", "version "],
        _DATE_FORMATS + ["#.#.##", "##.#.####"],
    ),
    ("address", [*_NO_CUE, "lives at ", "Adresse: ", "ship to "], _ADDRESS_FORMATS),
    (
        "name",
        ["Mr ", "Dr. ", "Frau ", "Mme ", "Sra. ", "my name is "],
        ["^~~~~~", "^~~~ ^~~~~~~~"],
    ),
]
_SENTENCE_PREFIXES = [
    "",
    "^~~~ ~~ ~~~~~~ ",
    "~~~~~~, ~~~ ~~~~~~~~ ~~ ",
    "~~~~~.\n",
    "^~~~~~ ~~~. ",
]
_SENTENCE_SUFFIXES = [
    "",
    ".",
    ", ~~~",
    " ~~~~ ~~~~~~.",
    " ~~ ~~~",
    "\n^~~~~",
    '" ~~~~~',
    " (~~~~)",
]


def generate_synthetic_examples(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate ``count`` rows of ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``)."""
    specs = typed_literal(
        [
            {"kind": kind, "leads": cues, "forms": templates}
            for kind, cues, templates in _EXAMPLE_SPECS
        ],
        "array<struct<kind: string, leads: array<string>, forms: array<string>>>",
    )
    spec = _random_choice(specs, "recipe")
    template = _random_choice(spec["forms"], "form")
    value, trailing_context = (
        split_part(template, lit("|"), lit(part_num)) for part_num in (1, 2)
    )
    before = concat(
        _random_choice(lit(_SENTENCE_PREFIXES), "opening"),
        _random_choice(spec["leads"], "lead"),
    )
    after = concat(trailing_context, _random_choice(lit(_SENTENCE_SUFFIXES), "ending"))
    parts = spark.range(count).select(
        spec["kind"].alias("kind"),
        _fill_placeholders(before, "before").alias("before"),
        bind_once(_fill_placeholders(value, "value"), _with_check_digit).alias("value"),
        _fill_placeholders(after, "after").alias("after"),
    )
    start = F.length("before")
    span = struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        concat("before", "value", "after").alias("text"),
        when(col("kind").isNull(), array()).otherwise(array(span)).alias("spans"),
    )


def _random_int(upper_bound: Column, *salts: Column) -> Column:
    return pmod(xxhash64("id", *salts), upper_bound).cast("int")


def _random_choice(choices: Column, salt: str) -> Column:
    return choices[_random_int(size(choices), lit(salt))]


def _fill_placeholders(template: Column, salt: str) -> Column:
    def fill_char(char: Column, index: Column) -> Column:
        alphabet = typed_literal(_PLACEHOLDER_ALPHABETS, "map<string, string>")[char]
        random_char = substr(
            alphabet, _random_int(F.length(alphabet), lit(salt), index) + 1, lit(1)
        )
        return coalesce(random_char, char)

    return array_join(transform(split(template, ""), fill_char), "")


def _with_check_digit(value: Column) -> Column:
    candidates = array(
        *(replace(value, lit("?"), lit(str(digit))) for digit in range(10))
    )
    return when(value.endswith("?"), F.filter(candidates, is_card_number)[0]).otherwise(
        value
    )
