"""Complete records out of landed raw files that don't parse, such as uploads cut short."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.schemas import RAW_FIELDS, RAW_RECORD
from reelstats.sources import landed

_SPACE = re.compile(r"[ \t\r\n]*")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON")


# Numbers are only passed over, so they're left as text, whatever their length.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def leading_objects(text: str) -> list[str]:
    """The objects that stand complete in a JSON array before its text breaks off or goes wrong."""
    after_space = lambda at: _SPACE.match(text, at).end()
    found, at, expected = [], after_space(0), "["
    while text.startswith(expected, at):
        start = after_space(at + 1)
        if not text.startswith("{", start):
            break
        try:
            _, end = _DECODER.raw_decode(text, start)
        except (ValueError, RecursionError):
            break
        found.append(text[start:end])
        at, expected = after_space(end), ","
    return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def _leading_objects(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else leading_objects(text))


def recover_records(files: DataFrame) -> DataFrame:
    """Records of the ``files`` that :func:`landed.read_landed_files` sets aside: `file_path`,
    `position` (from 1, in file order) and the raw fields.

    An array gives its complete objects up to the first fault, other files each line that is one
    object. Only broken arrays are read in Python: no SQL function tells where a text goes wrong.
    """
    content = F.col("content")
    broken = landed.classify_files(files).where(F.col("reason").isNotNull() & content.isNotNull())
    is_array = content.rlike(landed.ARRAY_START)
    lines = F.filter(F.split(content, r"\r?\n"), landed.is_object)
    texts = broken.select("file_path", F.when(~is_array, lines).alias("lines"),
                          _leading_objects(F.when(is_array, content)).alias("objects"))
    found = texts.select("file_path", F.posexplode(F.coalesce("lines", "objects")).alias("at", "text"))
    records = found.select("file_path", (F.col("at") + 1).alias("position"), F.from_json("text", RAW_RECORD).alias("r"))
    return records.select("file_path", "position", *[f"r.{c}" for c in RAW_FIELDS])
