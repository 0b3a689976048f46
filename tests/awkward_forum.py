"""A small, skewed forum dataset of mostly edge cases, where one user, question or id accounts for a third of the rows.

All posts, links, dump files and malformed documents here are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

from askmill.sources.schemas import COLLECTION_FIELDS

HOT_USER = "512"
HOT_QUESTION = 7
HOT_ANSWER = 1007

EDGE_CASE_OWNERS = [
    None,
    "",
    "NA",
    "na",
    " 26 ",
    "\t83\n",
    "+26",
    "0083",
    "-1",
    "0",
    "12.7",
    "1e2",
    "2147483647",
]
EDGE_CASE_OWNERS += ["2147483648", "-2147483648", "someone", "٢٦", "2 6", "\x0126"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "NA",
    "2008-01-01",
    "2008-02-30T10:00:00Z",
    "2009-02-29T10:00:00Z",
    "2008-01-01 10:00:00",
]
EDGE_CASE_TIMESTAMPS += [
    "2008-01-01T10:00:00.5Z",
    "2008-01-01T10:00:00+02:00",
    "2008-01-01T10:00:00Z\n",
    "2008-1-1T10:00:00Z",
]
EDGE_CASE_TIMESTAMPS += [
    " 2008-01-01T10:00:00Z",
    "2008-01-01T24:00:00Z",
    "2008-01-01T10:60:00Z",
    "2008-01-01t10:00:00z",
]
EDGE_CASE_TIMESTAMPS += [
    "0000-01-01T00:00:00Z",
    "1582-10-10T00:00:00Z",
    "1969-12-31T23:59:59Z",
    "2008-03-09T02:30:00Z",
]
EDGE_CASE_TIMESTAMPS += [
    "2007-12-31T23:59:59Z",
    "2008-01-01T00:00:00Z",
    "2009-01-01T23:59:59Z",
    "2009-01-02T00:00:00Z",
]
EDGE_CASE_SCORES = [None, None, 2**31 - 1, -(2**31), 500, 501]
EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    " padded ",
    "12345",
    '"',
    '""',
    'a,"b"\tc',
    "\r",
    "a\r\nb\rc\n",
    "back\\",
    '\\"',
    "#x",
]
EDGE_CASE_TEXTS += ["😀" * 20, "😀" * 21, "～", "nul\0byte", "a\N{LINE SEPARATOR}b"]
PHRASES = [
    "Java",
    "Javascript",
    "JavaScript",
    "Python",
    "C++",
    "C/C++,",
    "C++C#",
    "C#5",
    "Go",
    "Good",
    "éGoé",
    "_Go",
]
PHRASES += [
    "Ruby",
    "PHP5",
    "PHP",
    "XHTML",
    "CSSQL",
    "NoSQL",
    "SQL",
    "x.KlomError_2",
    "Errors",
    "Exception",
    "😀Go",
]
PHRASES += [
    "http://a.example/x",
    "https://b.example/",
    "http://c.example/",
    "http://d.example/",
    "http:///x",
]
PHRASES += [
    '<a href="http://bare.example">x</a>',
    "http://cut.example\n/",
    "http://cr.example\r/",
]
PHRASES += [
    "https://u:p@WWW.www.Host.example.:80?q",
    "http://É.example/",
    "http://www./",
    "http://http://e.example/",
]
PHRASES += [
    "HTTP://UP.example/",
    "a.b",
    "a+b",
    "(x)",
    "[y]",
    "\\Q\\E",
    "数据库",
    "plain",
    "\n",
    '"quoted, text"',
]
TERMS = [
    "JavaScript",
    "Java",
    "Javascript",
    "",
    None,
    "C++",
    "C",
    "a.b",
    "(x)",
    "[y",
    "\\E",
    "\\Q\\E",
    "数据",
    "数据库",
]
TERMS += ["SQL", "NoSQL", "Java", "😀G", "😀", "^", "-", "&&", " plain", "\n"]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    '[{"Id":1}]',
    "7",
    '{"Id":1',
    '{"Id":1} x',
    '{"Id":1}{"Id":2}',
]
MALFORMED_DOCUMENTS += ['{"Id":1},{"Id":2}', '{"Id":1}]', "{'Id':1}"]
EDGE_CASE_DOCUMENTS = [
    "{}",
    ' {"Id": 5}\n',
    '{"id":1,"Id":2}',
    '{"Id":1.0,"Score":1e2,"ParentId":"3"}',
    '{"Gone":null}',
]
EDGE_CASE_DOCUMENTS += [
    '{"Id":9223372036854775807,"Score":2147483648,"OwnerUserId":3000000000}',
    '{"Score":true}',
]
EDGE_CASE_DOCUMENTS += [
    '{"Inner":{"Id":9},"Tags":[1],"Title":42,"Body":"\\u00e9\\n\\ud83d\\ude00"}'
]
EDGE_CASE_DOCUMENTS += [
    '{"a.b":1,"Open":false}',
    '{"OwnerUserId":83.0,"":"unnamed"}',
    '{"OwnerUserId":-7 }',
]


def generate_edge_case_tables(seed=0):
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    questions = _add_duplicates(rng, [_random_question(rng) for _ in range(150)])
    answers = _add_duplicates(rng, [_random_answer(rng) for _ in range(600)])
    return {
        "questions": questions,
        "answers": answers,
        "answer_changes": _add_duplicates(
            rng, [_random_change(rng, i) for i in range(200)]
        ),
        "dump_files": [
            _random_dump_file(rng, file_id) for file_id in rng.sample(range(-3, 40), 16)
        ],
        "post_documents": _random_documents(rng),
        "score_requests": [
            (i, _random_owner(rng), _random_date_bound(rng), _random_date_bound(rng))
            for i in range(80)
        ]
        + [(i, HOT_USER, "1-1-2008", "01-01-2009") for i in range(80, 130)],
        "watched_domains": [
            ("a.example",),
            ("a.example",),
            ("A.EXAMPLE",),
            ("",),
            ("absent.example",),
            (None,),
        ],
        "mention_terms": rng.sample(list(enumerate(TERMS, start=-2)), len(TERMS)),
    }


def _pick_weighted(rng, hot_value, edge_cases, typical_value):
    return rng.choices(
        [hot_value, rng.choice(edge_cases), typical_value], weights=[3, 1, 5]
    )[0]


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_owner(rng):
    return _pick_weighted(
        rng,
        HOT_USER,
        EDGE_CASE_OWNERS,
        str(rng.choice([26, 83, 1580, 4101, rng.randrange(100, 140)])),
    )


def _random_timestamp(rng):
    base_date = rng.choice(
        [
            datetime(2007, 12, 30),
            datetime(2008, 1, 30),
            datetime(2008, 12, 31),
            datetime(2010, 12, 1),
        ]
    )
    timestamp = base_date + timedelta(
        minutes=30 * rng.randrange(200), seconds=rng.randrange(2)
    )
    return _pick_weighted(
        rng, "2008-01-31T23:30:00Z", EDGE_CASE_TIMESTAMPS, f"{timestamp.isoformat()}Z"
    )


def _random_score(rng):
    return _pick_weighted(rng, 0, EDGE_CASE_SCORES, rng.randrange(-5, 30))


def _random_question_id(rng):
    return _pick_weighted(
        rng, HOT_QUESTION, [None, None, -4, 0, 2**40, 2**63 - 1], rng.randrange(1, 120)
    )


def _random_text(rng):
    phrases = rng.choices(PHRASES, k=rng.randrange(25))
    phrases.append(f"https://forum.example/questions/{_random_question_id(rng)}/")
    return (
        rng.choice(EDGE_CASE_TEXTS)
        if rng.random() < 0.15
        else " ".join(rng.sample(phrases, len(phrases)))
    )


def _random_question(rng):
    closed_at = rng.choice(["NA", _random_timestamp(rng)])
    return (
        _random_question_id(rng),
        _random_owner(rng),
        _random_timestamp(rng),
        closed_at,
        _random_score(rng),
        rng.choice(EDGE_CASE_TEXTS),
        _random_text(rng),
    )


def _random_answer(rng):
    answer_id = _pick_weighted(
        rng, HOT_ANSWER, [None, None, -(2**63), 2**35], rng.randrange(1000, 1400)
    )
    return (
        answer_id,
        _random_owner(rng),
        _random_timestamp(rng),
        _random_question_id(rng),
        _random_score(rng),
    )


def _random_change(rng, index):
    changed_at = datetime(2011, 1, 1, tzinfo=UTC) + timedelta(minutes=20 * (index // 3))
    delay = rng.choice(
        [
            timedelta(0),
            timedelta(hours=1),
            timedelta(hours=1, microseconds=1),
            timedelta(days=4),
        ]
    )
    operation = rng.choice(["insert", "update", "update", "delete", "DELETE"])
    return (
        index * 5000 - 20_000,
        changed_at,
        changed_at + delay,
        operation,
        *_random_answer(rng),
    )


def _random_dump_file(rng, file_id):
    collection = rng.choice(["questions", "questions", "answers"])
    file_type = rng.choice(["csv", "tsv", "TSV"])
    fields = COLLECTION_FIELDS[collection]
    header = rng.sample(
        [*fields, "Extra", "ParentId" if collection == "questions" else "Title"],
        len(fields) + 1,
    )
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer,
        delimiter="\t" if file_type == "tsv" else ",",
        lineterminator=line_end,
        quoting=quoting,
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 12, 25])):
        post = dict(
            zip(
                fields,
                (
                    _random_question(rng)
                    if collection == "questions"
                    else _random_answer(rng)
                ),
            )
        )
        if rng.random() < 0.2:
            post[rng.choice(["Id", "Score"])] = rng.choice(
                ["NA", "1.0", " 1", "+07", "3000000000", "9" * 20]
            )
        record = [post.get(field) for field in header]
        writer.writerow(
            rng.choices(
                [record, record[:-1], [*record, ""], []], weights=[12, 1, 1, 1]
            )[0]
        )
    full_text = buffer.getvalue()
    contents = rng.choices(
        [full_text, line_end + full_text.removesuffix(line_end), ""], weights=[5, 5, 1]
    )[0]
    declared_collection = rng.choices([collection, "comments"], weights=[7, 1])[0]
    return (
        file_id,
        f"dump-{rng.randrange(12)}",
        declared_collection,
        file_type,
        contents,
    )


def _random_documents(rng):
    posts = [("questions", _random_question(rng)) for _ in range(20)] + [
        ("answers", _random_answer(rng)) for _ in range(40)
    ]
    documents = [
        (name, json.dumps(dict(zip(COLLECTION_FIELDS[name], post))))
        for name, post in posts
    ]
    documents += [
        (name, text)
        for text in MALFORMED_DOCUMENTS + EDGE_CASE_DOCUMENTS
        for name in ("answers", "Questions")
    ]
    return [(f"{i:024x}", *document) for i, document in enumerate(documents)]


def _random_date_bound(rng):
    edge_cases = [
        None,
        "",
        "30-02-2008",
        "01-01-08",
        "2008-01-01",
        "1/1/2008",
        "01-01-2008\n",
    ]
    edge_cases += ["1-1-0000", "1-1-0001", "31-12-9999"]
    typical_value = rng.choice(
        ["1-1-2008", "30-1-2008", "01-02-2008", "2-01-2009", "5-12-2010"]
    )
    return _pick_weighted(rng, "31-01-2008", edge_cases, typical_value)
