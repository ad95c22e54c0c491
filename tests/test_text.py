"""Test report parsing and word counts. All lines are synthetic, and many are deliberately malformed."""

from milepost.analytics.parsing import select_valid_lines, parse_lines, rejected
from milepost.analytics.words import running_word_counts, tokenize, word_counts
from tests.support import INT_MAX, INT_MIN, assert_same_rows, make_df

LINES_SCHEMA = "line_no BIGINT, line STRING"

VALID_LINE_CASES = {
    "0,1,95,0,1,0,10,52800": (0, 1, 95, 0, 1, 0, 10, 52800),
    '0,1,95,0,1,0,10,52800,junk,"': (0, 1, 95, 0, 1, 0, 10, 52800),
    "0,1,95,0,1,0,10,52800,,,": (0, 1, 95, 0, 1, 0, 10, 52800),
    "-0,+1,095,0,1,0,10,-5": (0, 1, 95, 0, 1, 0, 10, -5),
    f"{INT_MIN},{'0' * 9000}7,0,0,0,0,0,{INT_MAX}": (
        INT_MIN,
        7,
        0,
        0,
        0,
        0,
        0,
        INT_MAX,
    ),
}
INVALID_LINE_CASES = {
    None: ("short", None),
    "": ("short", None),
    "x,1,95,0,1,0,10": ("short", None),
    "0,1,95,0,1,0,10,,,": ("short", None),
    "0;1;95;0;1;0;10;52800": ("short", None),
    "0,1,95,0,1,0,10,,x": ("not_integer", 8),
    "0,1,,0,1,0,10,52800": ("not_integer", 3),
    "0,1, 95,0,1,0,10,52800": ("not_integer", 3),
    '0,1,"95",0,1,0,10,52800': ("not_integer", 3),
    "0,1,95.0,0,1,0,10,52800": ("not_integer", 3),
    "0,1,٩٥,0,1,0,10,52800": ("not_integer", 3),
    "0,1,95,0,x,0,10,99999999999": ("not_integer", 5),
    "0,1,95,0,1,0,10,52800\N{LINE SEPARATOR}": ("not_integer", 8),
    "time_s,vid,spd,xway,lane,dir,seg,pos": ("not_integer", 1),
    f"0,{INT_MAX + 1},x,0,1,0,10,52800": ("out_of_range", 2),
    f"0,1,95,0,1,0,10,{INT_MIN - 1}": ("out_of_range", 8),
}
TOKENIZATION_CASES = {
    None: [],
    "?!": [],
    "--Stop, STOP!": ["stop", "stop"],
    "it's\tLANE_2": ["it", "s", "lane_2"],
    "Größe año_2": ["gr", "e", "a", "o_2"],
    "İKI 5\N{KELVIN SIGN}": ["i", "ki", "5k"],
    "a" * 50_000: ["a" * 50_000],
}


def test_every_line_is_either_accepted_or_rejected(spark):
    lines = list(enumerate([*VALID_LINE_CASES, *INVALID_LINE_CASES]))
    parsed_df = parse_lines(make_df(spark, LINES_SCHEMA, lines).repartition(2))
    assert_same_rows(
        select_valid_lines(parsed_df),
        [(n, *VALID_LINE_CASES[line]) for n, line in lines if line in VALID_LINE_CASES],
    )
    assert_same_rows(
        rejected(parsed_df),
        [
            (n, line, *INVALID_LINE_CASES[line])
            for n, line in lines
            if line in INVALID_LINE_CASES
        ],
    )


def test_tokenize_extracts_lowercase_ascii_words(spark):
    expected = [
        (line_no, word_no, word)
        for line_no, words in enumerate(TOKENIZATION_CASES.values())
        for word_no, word in enumerate(words, 1)
    ]
    assert_same_rows(
        tokenize(
            make_df(spark, LINES_SCHEMA, enumerate(TOKENIZATION_CASES)).repartition(2)
        ),
        expected,
    )


def test_word_counts_are_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        counts_df = word_counts(
            make_df(spark, LINES_SCHEMA, [(1, "EXIT é"), (2, "EXIT")])
        )
        assert_same_rows(counts_df, [("exit", 2)])
    finally:
        locale.setDefault(original_locale)


def test_running_counts_accumulate_in_line_number_order(spark):
    counts_df = running_word_counts(
        make_df(spark, LINES_SCHEMA, [(9, "A"), (2, "a b a")])
    )
    assert_same_rows(
        counts_df, [(2, 1, "a", 1), (2, 2, "b", 1), (2, 3, "a", 2), (9, 1, "a", 3)]
    )
