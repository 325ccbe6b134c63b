"""Small tables that gather the edge cases. All rows, messages and damaged lines here are made up for the tests."""

from clickloom.operators.hops import PLAIN_BFS_LEVELS
from tests.support import make_timestamp, numbered

LARGE_INT = 5_000_000_000

# A follower chain that exceeds the depth limit of plain BFS.
CHAIN_LENGTH = PLAIN_BFS_LEVELS + 5

PAGECOUNTS = [
    ("20240228-000000", "en", "Main_Page", 7, 100),
    ("20240228-000000", "en", "Main_Page", 7, 100),
    ("20240229-010000", "en", "Main_Page", LARGE_INT, None),
    ("20240301", "en", "Main_Page", 3, 1),
    ("20240303-000000", "en", "Main_Page", 4, 1),
    ("20240228-000000", "en", "Falling", -5, 1),
    ("20240229-000000", "en", "Falling", -2, 1),
    ("20240230-000000", "en", "No_Such_Day", 9, 1),
    ("00000101-000000", "en", "Year_Zero", 9, 1),
    ("2024-02-29", "en", "uc_berkeley", 2, 1),
    ("20240229\n", "en", "UC_Berkeley", 3, 1),
    ("-120000", "en", "UC%20Berkeley", 1, 1),
    ("", "en", "_ _", 1, 1),
    (None, "en", "main_page", 1, 1),
    ("20240228-000000", "en", None, 6, 1),
    ("20240228-000000", "en", "", 6, 1),
    ("20240227-000000", "en", "Uncounted", None, None),
    ("20240228-000000", "EN", "Main_Page", 1, 1),
    ("20240228-000000", "en.b", "Main_Page", 0, 1),
    ("20240228-000000", "007", "Main_Page", 2, 1),
    ("20240228-000000", "", "Main_Page", 2, 1),
    ("20240228-000000", "a/b" * 200, "Main_Page", 2, 1),
    ("20240228-000000", "fo", "Main_Page", None, None),
    ("20240228-000000", None, "Main_Page", 2, 1),
    (None, None, None, None, None),
    *(
        ("20240305-000000", "en", name, 5, 1)
        for name in [*"abcdefghi", "～", "\U0001f600", "Z"]
    ),
]

PAGECOUNT_FILES = {
    "part-00000": [
        "20240228-000000 en Main_Page 7 100",
        "20240228-000000 en Main_Page 7 100",
        f"20240307-000000 en Main_Page {LARGE_INT} 90 extra fields",
        '20240307-000000 en "Quoted +2 10',
        '20240307-000000 en "Both" 002 10',
        "20240307-000000 en Back\\slash\\ 2 10",
        "20240307-000000 en null 2 -",
        "20240307-000000 en \0Nul 2 1",
        "#20240307 en Comment -3 1",
        "20240307-000000 de Main_Page x 10",
    ],
    "_odd name+%41=é": [
        "",
        "short",
        "short   ",
        "   ",
        " en",
        " en Leading 4 1",
        " 20240307-000000 en Shifted 4 1",
        "20240307-000000  en Doubled 4 1",
        "20240307-000000 en  8 1",
        "20240307-000000\ten\tTabs\t1\t1",
        "20240307-000000 en Unreadable x 10",
        "20240307-000000 en Unreadable 1.0 10",
        "20240307-000000 en Unreadable ٣ 10",
        "20240307-000000 en Unreadable 9223372036854775808 10",
        "20240307-000000 en Unreadable 5\r",
        "20240307-000000 en Unreadable \t5 10",
        "20240307-000000 en Carriage\rReturn 5 10",
        "20240307-000000 en Wide 1 1" + " x" * 30_000,
    ],
    "007": ["20240307-000000 en Main_Page 1"],
    "": ["20240307-000000 en.b Main_Page 9 10"],
}

STATUSES = [
    (1, make_timestamp(-20), make_timestamp(-20), 1, "#a #a #b"),
    (1, make_timestamp(-20), make_timestamp(-20), 1, "#a #a #b"),
    (2, make_timestamp(0), make_timestamp(-300), 2, "#A x#no  # #UCBerkeley"),
    (
        3,
        make_timestamp(29.999999),
        make_timestamp(329.999999),
        None,
        "#a #b, #a\t#c #d\n#e #f\u00a0#g",
    ),
    (4, make_timestamp(30), make_timestamp(-270.000001), 3, "#late #Sink ##sink"),
    (5, make_timestamp(31), make_timestamp(7200), 3, "#future #a"),
    (6, make_timestamp(31), None, 4, "#undated #～ #\U0001f600"),
    (7, make_timestamp(60), make_timestamp(60), 4, None),
    (8, make_timestamp(60), make_timestamp(60), 4, ""),
    (
        9,
        make_timestamp(120),
        make_timestamp(119),
        5,
        " ".join(f"#spam{number}" for number in range(75)) + " #a",
    ),
    (10, make_timestamp(150), make_timestamp(150), 5, "#b " * 6),
    (11, make_timestamp(400), make_timestamp(700), 6, "#early #ucberkeley"),
    (12, make_timestamp(400), make_timestamp(100), 6, "#straggler " * 5),
    (7, make_timestamp(900), make_timestamp(899), 7, "#changed on redelivery"),
    (6, make_timestamp(901), make_timestamp(901), 4, "#dated on redelivery"),
    (1, make_timestamp(90_000), make_timestamp(-20), 1, "#a #a #b"),
    (13, make_timestamp(90_010), make_timestamp(90_010), 8, "no tags"),
]

RATINGS = [
    *(
        (user, item, 1.0 + user * item % 5, 1000 + user + 3 * item)
        for user in range(1, 7)
        for item in range(1, 16)
    ),
    *((LARGE_INT, item, 4.5, 1000) for item in range(1, 61)),
    (1, 1, 2.0, 1004),
    (1, 1, 5.0, 1004),
    (0, 2, 0.0, 0),
    (2, -LARGE_INT, 7.5, -19),
    (70, 1, 4.0, 1006),
    (70, 1, 4.0, 1006),
    (1, 70, 4.0, 1008),
    (71, 71, 4.0, 1009),
    (None, 1, 3.0, 1000),
    (1, None, 3.0, 1000),
    (1, 20, None, 1000),
    (1, 21, 3.0, None),
    (1, 22, float("nan"), 1000),
    (1, 23, float("-inf"), 1000),
]

RATING_FILES = {
    "ratings-a.dat": [
        "user::item::rating::time",
        "1::1::1::1004",
        "1::1::1.5::1004",
        "1::2::5::3",
        "+02::003::-4.50::2000::mobile",
        "80::1::4::-13",
        "80::1::4::-13",
        "80::2::2::1001",
        "81::999::2::1001",
    ],
    "ratings-b.dat": [
        "",
        "1::2::3",
        "1::2::::4",
        "1:::2::3::4",
        " 1::2::3::4",
        "1::2::3::4 ",
        "1::2::NaN::4",
        "1::2::3,5::4",
        "1::2::3.::4",
        "1::2::.5::4",
        "1::2::1e1::4",
        "1::2::3::4.0",
        "1::2::3::9223372036854775808",
    ],
    "single": [f"{LARGE_INT}::5::3::-9223372036854775808"],
}

MOVIES = [
    (1, " Padded ", None),
    (2, None, "Drama"),
    (3, "Twin", ""),
    (4, "Twin", ""),
    (500, "Unrated", "Drama"),
]

MOVIE_LINES = [
    '1::"Q" A: b (1999)::X|Y',
    "2::First",
    "002::Second, The::Z",
    "2::",
    "2::::",
    "3::::Genre only",
    "4:::",
    "5::::::x",
    "-6:: padded ",
    " 7::Padded id",
    "x::No id",
    "8",
    "",
]

PEOPLE = [
    (1, "Ada", 30),
    (1, "Ada", 30),
    (2, "Bo", 31),
    (3, None, 31),
    (4, "", None),
    (5, " Cy %s ", 29),
    (6, "Lone", 80),
    (7, None, None),
    (8, "Low", -(2**31)),
    (LARGE_INT, "Big", 200),
    *((100 + step, f"Link {step}", 40) for step in range(CHAIN_LENGTH + 1)),
]

LIKES = [
    (2, 1, 5),
    (2, 1, 5),
    (3, 1, 6),
    (1, 3, 7),
    (1, 2, 9),
    (1, 1, 8),
    (4, 1, None),
    (5, 1, 0),
    (1, 5, 3),
    (4, 7, -1),
    (8, 4, 1),
    (99, 98, 6),
    (LARGE_INT, 99, 2),
    (-3, -3, 9),
    (100, 2, 1),
    *((101 + step, 100 + step, 6) for step in range(CHAIN_LENGTH)),
]

ARTICLE_FILES = {
    "part-00001": [
        "UC Berkeley\t[[Berkeley]] [[berkeley]] [[California]] [[Missing]]",
        "Berkeley\t[[UCBerkeley]] [[California|the state]] [[missing]] [[Missing]]",
        "California\t[[Berkeley]] [[California]] [[Sink]] [[Cal]] [[Sink#Top]] [[UC_Berkeley]]",
        "Sink\tno links\t[[Berkeley]] REDIRECT",
        "",
        "Cal\t#REDIRECT [[UC Berkeley]]",
    ],
    "redirects": [
        *(f"Step {step + 1}\t#REDIRECT [[step{step}]]" for step in range(6)),
        "Step 0\t[[Sink]] #REDIRECT [[Cal]] [[Sink]]",
        "Step 0\tREDIRECT [[Zürich]]",
        "Ring\tREDIRECT [[Round]]",
        "Round\tREDIRECT [[Ring]]",
        "Into ring\tREDIRECT [[Ring]]",
        "Itself\tREDIRECT [[Itself]]",
        "Nowhere\tREDIRECT",
        "Via nowhere\tREDIRECT [[Nowhere]]",
        "Lost\tREDIRECT [[Missing]]",
        "Sink\tREDIRECT [[Berkeley]]",
        "\tREDIRECT [[Berkeley]]",
    ],
    "part1": ["Island\t[[Island]] \U0001f600"],
    "Part-00011": [
        "NoBody\t",
        "NoBody\t\t\t",
        "NoTab",
        "\t",
        "Empty body\t\tthird",
        "Blank body\t ",
    ],
    "part-00010": [
        "\t[[Berkeley]] from no title",
        " \x1f\t[[Untitled target]]",
        "\x01 uc  berkeley\x0b\t\0 [[ Sink ]]\r",
        "\u00a0Sink\t#redirect [[Sink]]",
        "a~\t[[]] ]] [[ ]] [[[b_]]] [[x [[b_]] y]] [[b _]] [[][[]]] [[b_]] [[unclosed [[again",
        "b_\t[[]]",
        "b_\t[[]]",
        "Zürich \U0001f600\t[[ZÜRICH\U0001f600]] [[～]]",
        "～\t[[\U0001f600]]",
        "\U0001f600\tend",
    ],
}

TABLES = {
    "pagecounts": PAGECOUNTS,
    "pagecount_lines": numbered(PAGECOUNT_FILES)[::-1],
    "statuses": STATUSES[::-1],
    "ratings": RATINGS,
    "rating_lines": numbered(RATING_FILES)[::-1],
    "movies": MOVIES,
    "movie_lines": list(enumerate(MOVIE_LINES, 1))[::-1],
    "personal_ratings": [(1, 5.0), (1, 5.0), (2, 0.0), (3, 1.0), (4, 5.5), (900, 3.0)],
    "people": PEOPLE,
    "likes": LIKES,
    "article_lines": numbered(ARTICLE_FILES)[::-1],
}
