"""Operations notes and call transcripts: parsing, previews and keyword search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions import text as T
from cellpulse.functions.privacy import dated_pseudonym

NOTES_FOLDER = "noc_notes"
TRANSCRIPTS_FOLDER = "transcripts"


def parse_noc_notes(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Decode note files and extract name, folder date, incident id and three headers.

    A missing header gives ''; an empty header line yields the next line, and
    trailing spaces are kept, because the header pattern's white space spans
    line breaks.
    """
    raw_text = T.decode_utf8(content)
    name = T.file_name(path)
    return files.withColumns({
        "raw_text": raw_text,
        "file_name": name,
        "file_date": T.folder_date(path, NOTES_FOLDER),
        "incident_id": T.first_match(name, r"(INC-\d+)"),
    }).withColumns({
        "engineer": T.header_value("raw_text", "ENGINEER"),
        "region": T.header_value("raw_text", "REGION"),
        "devices": T.header_value("raw_text", "DEVICES"),
    })


def parse_transcripts(files: DataFrame, path: str = "path", content: str = "content",
                      length: str = "length") -> DataFrame:
    """Decode transcript files and extract name, folder date, call id and byte size."""
    name = T.file_name(path)
    return files.withColumns({
        "raw_text": T.decode_utf8(content),
        "file_name": name,
        "file_date": T.folder_date(path, TRANSCRIPTS_FOLDER),
        "call_id": T.first_match(name, r"(CALL-\d+)"),
        "file_size_bytes": F.col(length).cast("long"),
    })


#: A plus sign directly followed by 8 to 15 digits and no further one.
PHONE_NUMBER = r"\+[0-9]{8,15}(?![0-9])"
MASK = "[phone]"


def mask_transcripts(parsed: DataFrame) -> DataFrame:
    """Parsed transcripts without phone numbers: path, file_date, call_id, masked_text and numbers_hashed.

    The numbers leave the text and stay, in order of first mention, as the pseudonyms that call
    records of the transcript's day carry, so a conversation still joins its calls. Without a
    date there is no pseudonym: ``numbers_hashed`` is NULL.
    """
    numbers = F.array_distinct(F.regexp_extract_all("raw_text", F.lit(PHONE_NUMBER), 0))
    hashed = F.transform(numbers, lambda n: dated_pseudonym(n, "file_date"))
    return parsed.select("path", "file_date", "call_id", F.regexp_replace("raw_text", PHONE_NUMBER, MASK).alias("masked_text"),
                         F.when(F.col("file_date").isNotNull(), hashed).alias("numbers_hashed"))


def note_preview(notes: DataFrame, k: int = 5, chars: int = 150, path: str = "path") -> DataFrame:
    """The first k notes by date (NULL first), incident id and path, with a text preview."""
    return (notes.orderBy(F.col("file_date").asc_nulls_first(), F.col("incident_id").asc_nulls_first(),
                          F.col(path).asc_nulls_first())
                 .limit(k)
                 .select("incident_id", "engineer", "region", "file_date",
                         F.substring("raw_text", 1, chars).alias("text_preview")))


def transcript_preview(transcripts: DataFrame, k: int = 5, chars: int = 200,
                       path: str = "path") -> DataFrame:
    """The first k transcripts by date (NULL first), call id and path, with a text preview."""
    return (transcripts.orderBy(F.col("file_date").asc_nulls_first(), F.col("call_id").asc_nulls_first(),
                                F.col(path).asc_nulls_first())
                       .limit(k)
                       .select("call_id", "file_date", "file_size_bytes",
                               F.substring("raw_text", 1, chars).alias("text_preview")))


#: Letters of the pieces by which keywords are looked up; longer keywords are looked up by their beginning.
PIECE_LETTERS = 16
#: Letters that a piece must share with a keyword to be looked up at all, and classes of these beginnings.
BEGINNING_LETTERS, BEGINNINGS = 3, 4096


def _beginning(piece: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring(piece, 1, BEGINNING_LETTERS)), F.lit(BEGINNINGS))


def _notes_by_piece(notes: DataFrame, pieces: DataFrame) -> DataFrame:
    """path and piece of every note that holds one of ``pieces`` (piece, letters)."""
    # At most BEGINNINGS rows for each of the PIECE_LETTERS + 1 lengths, whatever the number of keywords.
    beginnings = pieces.select("letters", _beginning(F.col("piece")).alias("beginning")).distinct()
    lengths = pieces.select("letters").distinct()
    # Code points as an array, so each piece is cut at its place rather than sought from the start of a long note.
    chars = notes.select("path", F.regexp_extract_all("lowered", F.lit("(?s)."), 0).alias("chars"))
    last = F.size("chars") - F.col("letters") + 1
    cut = (chars.join(F.broadcast(lengths), F.size("chars") >= F.col("letters"))
           .select("path", "letters", F.explode(F.when(F.col("letters") == 0, F.array(F.lit(""))).otherwise(F.transform(
               F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.array_join(F.slice("chars", i, F.col("letters")), "")))).alias("piece")))
    likely = cut.withColumn("beginning", _beginning(F.col("piece"))).join(F.broadcast(beginnings), ["letters", "beginning"], "left_semi")
    return likely.select("path", "piece").distinct().join(pieces.select("piece"), "piece", "left_semi")


def search_notes(notes: DataFrame, keywords: DataFrame, max_notes: int = 3, excerpt_chars: int = 600) -> DataFrame:
    """For each keyword, the first ``max_notes`` notes (by path) containing it, case-insensitively.

    ``notes`` has ``path`` and ``text``; ``keywords`` has ``keyword``. The empty
    keyword matches every note. A keyword without a match yields one row with
    a message instead of a file. Matching is a literal substring test on the
    lower-cased text, never a regular expression.

    Notes are cut into pieces of the keywords' lengths, up to 16 letters, and those pieces that
    may begin a keyword meet the keywords in an equi-join. Longer keywords are then sought in
    the notes that hold their beginning. Four keywords and a million take the same plan.
    """
    lowered = F.lower("keyword")
    kw = (keywords.select("keyword").filter(F.col("keyword").isNotNull()).distinct()
                  .select("keyword", lowered.alias("wanted"), F.substring(lowered, 1, PIECE_LETTERS).alias("piece"))
                  .withColumn("letters", F.length("piece")))
    prepared = notes.select("path", F.lower("text").alias("lowered"))
    found = _notes_by_piece(prepared, kw.select("piece", "letters").distinct()).join(kw, "piece")
    longer = F.length("wanted") > PIECE_LETTERS
    matches = (found.filter(~longer).select("keyword", "path")
               .unionByName(found.filter(longer).join(prepared, "path").filter(F.col("lowered").contains(F.col("wanted")))
                            .select("keyword", "path")))
    w = Window.partitionBy("keyword").orderBy("path")
    ranked = (matches.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= max_notes)
                     .join(notes.select("path", F.substring("text", 1, excerpt_chars).alias("excerpt")), "path")
                     .select("keyword", "rank", T.file_name("path").alias("file"), "excerpt"))
    # Keywords without a match keep one row, with a message instead of a file.
    out = kw.select("keyword").join(ranked, "keyword", "left")
    message = F.when(F.col("rank").isNull(),
                     F.format_string("No NOC notes found matching '%s'", F.col("keyword")))
    return out.select("keyword", "rank", "file", "excerpt", message.alias("message"))


def searchable_notes(notes_files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Note files ending in '.txt' as (path, text), invalid UTF-8 replaced by U+FFFD."""
    return (notes_files.filter(F.col(path).endswith(".txt"))
                       .select(F.col(path).alias("path"), T.decode_utf8(content).alias("text")))
