"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree.

Notices are matched by cosine similarity between sparse TF-IDF vectors of word unigrams and bigrams. They can appear
anywhere in a file: a template's rarest bigrams act as anchors, and the window aligned with each anchor is scored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from math import hypot, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    when,
)

from orderloom.llm.documents import (
    join_results,
    tokenize_words,
    text_bytes,
    with_struct_fields,
)
from orderloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from orderloom.llm.runtime import Steps, map_rows, row_udf
from orderloom.operators.frames import unused_column_name
from orderloom.operators.joins import lookup_join

MIN_SIMILARITY = 0.8
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"

_ANCHORS_PER_TEMPLATE = 4
_MATCH_SCHEMA = "struct<license: string, similarity: double>"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``license``, ``similarity``, ``license_origin`` and ``license_path`` to ``files`` (path, text).

    The origin is "header" for a file's own notice, "license_file" for a file such as LICENSE or COPYING, and
    "inherited" for a license taken from the nearest enclosing directory with such a file. ``license_path`` is the
    source file. An unrecognised license file blocks inheritance from parent directories and yields a null license.
    All four columns are null if nothing applies. Null or empty texts have no notice, null paths inherit nothing, and
    empty path segments are ignored. If a directory has several license files, the one with the highest similarity is
    used, with ties broken by path. Duplicate rows get identical results, and texts are always searched in full.
    """
    with Steps(files.sparkSession) as steps:
        vocabulary = {
            term
            for _, template in templates
            for term in _extract_terms(tokenize_words(template.encode()))
        }
        counts = map_rows(
            files.select(text_bytes()),
            partial(_count_terms, vocabulary),
            "term binary, n long",
        )
        doc_frequencies = {
            bytes(term): n
            for term, n in counts.groupBy("term").agg(F.sum("n")).collect()
        }
        index = steps.spark.sparkContext.broadcast(
            TemplateIndex(templates, doc_frequencies, min_similarity)
        )
        match_udf = row_udf(lambda text: index.value.best_match(text), _MATCH_SCHEMA)
        is_license_file = col("path").rlike(LICENSE_FILE_PATTERN)
        license_files = files.filter(is_license_file).select(
            "path", match_udf(text_bytes()).alias("match")
        )
        inherited = steps.result(_find_nearest_license_files(files, license_files))

    match_col = unused_column_name(files, "_own")
    df, inherited_col = join_results(
        files.withColumn(match_col, match_udf(text_bytes())),
        _parent_directory(),
        inherited,
        often_small=True,
    )
    direct_license = struct(
        col(match_col)["license"].alias("license"),
        col(match_col)["similarity"].alias("similarity"),
        when(is_license_file, "license_file")
        .otherwise("header")
        .alias("license_origin"),
        col("path").alias("license_path"),
    )
    resolved_license = when(col(match_col).isNotNull(), direct_license).otherwise(
        col(inherited_col)
    )
    return with_struct_fields(df, resolved_license).drop(match_col, inherited_col)


class TemplateIndex:
    """An index of license templates as TF-IDF vectors.

    ``frequencies`` maps each term to its document frequency, and the empty term to the total number of files.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        frequencies: Mapping[bytes, int],
        min_similarity: float,
    ):
        self._frequencies = frequencies
        self._min_similarity = min_similarity
        self._anchored: defaultdict[tuple, list[tuple]] = defaultdict(list)
        for license_id, template in templates:
            words = tokenize_words(template.encode())
            vector = self._unit_vector(words)
            bigrams_by_idf = sorted(
                enumerate(pairwise(words)),
                key=lambda entry: -self._idf(b" ".join(entry[1])),
            )
            for offset, bigram in bigrams_by_idf[
                : max(_ANCHORS_PER_TEMPLATE, len(words) // 3)
            ]:
                self._anchored[bigram].append((license_id, offset, len(words), vector))

    def best_match(self, text: bytes) -> tuple[str, float] | None:
        """Return the best matching license and its similarity, or None if no template meets the threshold.

        Ties are broken by longest template, then by license id.
        """
        words = tokenize_words(text)
        if self._anchored.keys().isdisjoint(pairwise(words)):
            return None
        matches = set()
        for position, bigram in enumerate(pairwise(words)):
            for license_id, offset, length, template in self._anchored.get(bigram, ()):
                passage = self._unit_vector(
                    words[max(0, position - offset) : position - offset + length]
                )
                cosine = round(
                    sum(
                        weight * passage.get(term, 0)
                        for term, weight in template.items()
                    ),
                    9,
                )
                if cosine >= self._min_similarity:
                    matches.add(
                        (
                            license_id == ALL_RIGHTS_RESERVED,
                            -cosine,
                            -length,
                            license_id,
                        )
                    )
        if not matches:
            return None
        _, negated_cosine, _, license_id = min(matches)
        return license_id, -negated_cosine

    def _idf(self, term: bytes) -> float:
        return 1 + log(
            (1 + self._frequencies.get(b"", 0)) / (1 + self._frequencies.get(term, 0))
        )

    def _unit_vector(self, words: Sequence[bytes]) -> dict[bytes, float]:
        weights = {
            term: (1 + log(n)) * self._idf(term)
            for term, n in Counter(_extract_terms(words)).items()
        }
        norm = hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _extract_terms(words: Sequence[bytes]) -> list[bytes]:
    return [*words, *map(b" ".join, pairwise(words))]


def _count_terms(vocabulary: set[bytes], texts: Iterator[tuple]) -> Iterator[tuple]:
    counts: Counter[bytes] = Counter()
    for (text,) in texts:
        counts.update(
            [b"", *vocabulary.intersection(_extract_terms(tokenize_words(text)))]
        )
    return iter(counts.items())


def _parent_directory() -> Column:
    """Return ``path`` without its last segment. The root directory is the empty string."""
    segments = array_remove(split("path", "/"), "")
    return array_join(F.slice(segments, 1, greatest(size(segments) - 1, lit(0))), "/")


def _find_nearest_license_files(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the license each directory inherits. The ancestor join runs on distinct directories, not on files."""
    priority = struct(-coalesce("match.similarity", lit(0.0)), "path", "match.license")
    directory_licenses = license_files.groupBy(
        _parent_directory().alias("ancestor")
    ).agg(
        min_by(struct("match.license", "match.similarity", "path"), priority).alias(
            "file"
        )
    )
    segments = array_remove(split("directory", "/"), "")
    ancestors = (
        files.select(_parent_directory().alias("directory"))
        .dropna()
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(segments))))
        .withColumn("ancestor", array_join(F.slice(segments, 1, col("depth")), "/"))
    )
    ancestor_licenses = lookup_join(ancestors, directory_licenses, "ancestor")
    nearest = ancestor_licenses.groupBy("directory").agg(
        max_by("file", "depth").alias("file")
    )
    return nearest.selectExpr(
        "directory",
        "file.license",
        "file.similarity",
        "'inherited' AS license_origin",
        "file.path AS license_path",
    )
