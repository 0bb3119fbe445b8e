"""A small synthetic text corpus covering the edge cases that the table schemas allow."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


STORY_TEXT = "The cat sat on the MAT. cat and dog, dog «the» the, of ship sea sea"

BOOKS = [
    ("texts/English/story.txt", STORY_TEXT, "Ana"),
    ("texts/English/story (1).txt", STORY_TEXT, "Ana"),
    ("texts/English/story (2).txt", STORY_TEXT + " mast", "ana"),
    (
        "texts/English/a+b 100%20 #1.txt",
        "\ufeffShip\r\nSEA\x1fsail\x85wind\xa0cat\u3000zero\u200bwidth",
        "Ana ",
    ),
    ("texts/English/only stop words.txt", "the and of", "Quiet"),
    ("texts/English/null.txt", None, None),
    ("texts/English/empty.txt", "", "Ana"),
    ("texts/Blank/blank.txt", " \n\t\u2028", None),
    ("texts/english/lower case.txt", "the cat", "Bo"),
    ("texts/English/drafts/deep.txt", "the dog — ... «dog» don't $5", "Bo"),
    ("no folder.txt", "the cat ΟΔΟΣ ΟΔΟΣ. Σ İstanbul Straße", None),
    ("no folder either.txt", "cat e\u0301 é \U0001d11e \uffee", "Bo"),
    ("texts/German/katze.txt", 'Die Katze und the cat "quoted" back\\slash', "Cy"),
    ("texts/German/long token.txt", "x" * 5000 + " refrain" * 300, "Cy"),
    *[
        (
            f"texts/Russian/{n}.txt",
            f"И кот и {'море ' * (n % 4)} имя{n} слово{n % 5}",
            "Di",
        )
        for n in range(140)
    ],
]

NEW_BOOKS = [
    ("texts/English/new.txt", "The cat meets a zebra cat", at(23.9), at(24)),
    ("texts/English/new.txt", "The cat meets a zebra cat", at(23.9), at(24)),
    ("texts/English/unknown.txt", "zebra okapi", at(24.1), at(25)),
    ("texts/English/termless.txt", "the", at(30), at(31)),
    ("texts/Mute/null.txt", None, at(50), at(51)),
    ("texts/Russian/undated.txt", "кот и море", None, at(60)),
    ("late.txt", "the sea ship ship", at(1), at(200)),
    ("texts/English/late.txt", "cat dog", at(2), at(201)),
]

BOOK_CHANGES = [
    (1, "texts/English/story.txt", "put", "first edit", at(1), at(1)),
    (3, "texts/English/story.txt", "put", "same second wins", at(2), at(2)),
    (2, "texts/English/story.txt", "put", "same second loses", at(2), at(90)),
    (4, "texts/German/katze.txt", "delete", "meaningless", at(5), at(5)),
    (4, "texts/German/katze.txt", "delete", "meaningless", at(5), at(5)),
    (5, "texts/German/katze.txt", "put", "late and older", at(4), at(100)),
    (6, "texts/english/lower case.txt", "delete", None, at(6), at(6)),
    (7, "texts/english/lower case.txt", "put", "back again", at(7), at(95)),
    (8, "texts/English/added.txt", "put", None, at(8), at(8)),
    (9, "texts/English/never there.txt", "delete", None, at(9), at(9)),
    (10, "no folder.txt", "touch", "meaningless", at(10), at(10)),
    (11, "no folder.txt", "PUT", "wrong case", at(11), at(11)),
]

STOP_WORDS = [
    *[
        ("English", word)
        for word in (
            "the",
            "the",
            "and",
            "of",
            "don't",
            "",
            "CAT",
            "dog ",
            "${x}",
            "a\\",
            None,
        )
    ],
    *[
        ("German", "die"),
        ("German", "und"),
        (None, "cat"),
        ("Danish", "og"),
        ("Russian", None),
    ],
]

SAVED_TERMS = [
    "cat",
    "dog",
    "dog,",
    "sea",
    "ship",
    "кот",
    "и",
    "море",
    '"quoted"',
    "back\\slash",
    "in no book",
    "the",
]

SAVED_TOPICS = [
    (1, 0, [0, 3, 4], [0.5, 0.001, 0.00025]),
    (1, 0, [0, 3, 4], [0.5, 0.001, 0.00025]),
    (1, 1, [5, 6, 5, -1, 99, 7, 0], [0.3, 0.2, 0.2, 0.1, 0.1, 0.05, 0.05]),
    (1, 2, [], []),
    (1, 3, None, None),
    (2, 0, [8, 9, 2, 10], [0.4, 0.3, 0.2, 0.1]),
    (2, 1, [1], [0.0]),
    (2, 2, [77], [1.0]),
    (2, 3, list(range(12)), [1 / 12] * 12),
    (2, 4, [9], [123456789.125]),
]

SAVED_SEARCHES = [
    (1, "English", "The CAT\u3000cat sea unheard"),
    (2, None, "the"),
    (3, "English", "the and"),
    (4, "English", None),
    (5, "Russian", "море кот"),
    (6, "German", ""),
]

RAW_FILES = [
    ("texts/English/a b+c, 100%20 #1.txt", b"The cat\r\nsat cat\n"),
    ("texts/English/[draft] {a,b}: what?.txt", b"\xef\xbb\xbfdog sea"),
    ("texts/English/bad.txt", b"cat \xff cut \xd0"),
    ("texts/English/empty.txt", b""),
    ("texts/English/_empty.txt", b""),
    ("texts/Old Norse/saga.txt", b"the ship"),
    ("texts/_lang=x/odd.txt", b"ship"),
    ("texts/_old/odd.txt", b"mast"),
    ("texts/en:old/a.txt", b"sail"),
    ("texts/Russian/повесть.txt", "кот и море".encode()),
    ("texts/English/__hidden.txt", b"hidden"),
    ("texts/English/_a=b.txt", b"hidden"),
    ("texts/English/.hidden.txt", b"hidden"),
    ("texts/English/LOUD.TXT", b"loud"),
    ("texts/English/old.txt.bak", b"old"),
    ("texts/English/drafts/deep.txt", b"deep"),
    ("texts/top.txt", b"top"),
    ("notes/English/note.txt", b"note"),
]

HEADER = "topic,termWordsStr,termWeightsStr"
BROKEN_LINES = [
    '1,"open,0.5',
    '2,a"b,1',
    '3,"a"b,1',
    "4,short",
    "5,a,1,long",
    "#6,a,1",
    "2147483648,a,1",
]

REPORT_FILES = [
    (
        "whole",
        "part-00000.csv",
        f'{HEADER}\n1,"кот,,say\\",a\\\\","0.5,2.5E-4"\n0,plain,1.0\n',
    ),
    (
        "whole",
        "part-00002.csv",
        f'{HEADER}\r\n\r\n0,plain,1.0\r\n"12","",\r\n-3," a ",#',
    ),
    ("whole", "part-00003.csv", f"{HEADER}\n"),
    ("whole", "part-00004.csv", ""),
    ("whole", "_SUCCESS", ""),
    ("whole", ".part-00000.csv.crc", "crc\0\0\0\2\0stale"),
    ("whole", "part-00009.csv.tmp", f"{HEADER}\n9,a,1\n"),
    ("broken", "part-0.csv", "\n".join([HEADER, *BROKEN_LINES, "7,ok,1"])),
    ("k=10 50%", "part-0.csv", 'termWeightsStr,topic,termWordsStr\n"0.1",2,"a,b"\n'),
    ("k=10 50%", "part-1.csv", f"{HEADER},remark,remark\n3,c,0.2,first,second\n"),
    ("k=10 50%", "part-2 (1).csv", "topic,termWordsStr\n2,d\n"),
    ("run-2025-03-01T10:00+01", "part-0.csv", f"{HEADER}\n4,a,1\n"),
    ("007", "part-0.csv", f"{HEADER}\n+007,a,1\n"),
    ("no topic", "part-0.csv", "termWordsStr\na\n"),
    ("no parts", "_SUCCESS", ""),
    ("no parts", "summary.csv", f"{HEADER}\n1,a,1\n"),
]


def write(output_dir: Path) -> None:
    string_type = pa.string()
    long_type = pa.int64()
    timestamp_type = pa.timestamp("us", "UTC")
    int_array_type = pa.list_(pa.int32())
    double_array_type = pa.list_(pa.float64())
    topic_weights = (
        np.random.default_rng(1).integers(1, 6, (len(SAVED_TERMS), 10)).astype(float)
        ** 3
    )
    document_rows = [
        (doc_id, body, ("en", "ru", None)[doc_id % 3])
        for doc_id, (_, body, _) in enumerate(BOOKS)
    ]

    def table(name: str, rows: list[tuple], **columns: pa.DataType) -> None:
        column_values = [list(column) for column in zip(*rows, strict=True)]
        pq.write_table(
            pa.table(column_values, schema=pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )

    table("books", BOOKS, file_path=string_type, text=string_type, author=string_type)
    table(
        "new_books",
        NEW_BOOKS,
        file_path=string_type,
        text=string_type,
        written_at=timestamp_type,
        received_at=timestamp_type,
    )
    change_columns = {
        "change_id": long_type,
        "file_path": string_type,
        "change_kind": string_type,
        "text": string_type,
    }
    table(
        "book_changes",
        BOOK_CHANGES,
        **change_columns,
        changed_at=timestamp_type,
        received_at=timestamp_type,
    )
    table("stop_words", STOP_WORDS, lang=string_type, word=string_type)
    model_rows = [
        (term, index, topic_weights[index]) for index, term in enumerate(SAVED_TERMS)
    ]
    table(
        "saved_model",
        model_rows,
        term=string_type,
        term_index=long_type,
        topic_weights=double_array_type,
    )
    table(
        "saved_topics",
        SAVED_TOPICS,
        run_id=long_type,
        topic=pa.int32(),
        term_indices=int_array_type,
        term_weights=double_array_type,
    )
    table(
        "saved_searches",
        SAVED_SEARCHES,
        search_id=long_type,
        lang=string_type,
        query_text=string_type,
    )
    table(
        "documents", document_rows, doc_id=long_type, text=string_type, lang=string_type
    )
    raw_file_rows = [(*row, at(n)) for n, row in enumerate(RAW_FILES)]
    table(
        "raw_files",
        raw_file_rows,
        file_path=string_type,
        file_bytes=pa.binary(),
        modified_at=timestamp_type,
    )
    report_file_rows = [(*row, at(n)) for n, row in enumerate(REPORT_FILES)]
    table(
        "report_files",
        report_file_rows,
        folder=string_type,
        file_name=string_type,
        file_text=string_type,
        modified_at=timestamp_type,
    )
