"""Document fingerprints from the words that follow very common ones.

Common words are spread evenly over running prose but rare in menus, lists and other page
furniture. Each of them anchors a chain of the next content words, and the set of a text's chains
is its fingerprint. Sets are put in classes by length: two sets whose classes are not neighbours
differ so much in length that their Jaccard similarity must be small, and are not compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish prose.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "au de des du en est et la le les par pas pour que qui sur un une "
           "das dem den der die ein eine im ist mit nicht sich und von zu "
           "como con del el es las los no para por se su una y").split()
CHAIN_WORDS = 3
MARK = "\u0001"
LEAST_LIKENESS = 0.05


def spot_signatures(text: str | Column) -> Column:
    """The text's fingerprint as a sorted array of different 32-bit chain hashes.

    A text without anchors has a chain at every word, and one without words the hash of the text
    itself, so only texts that are alike share a fingerprint. Null counts as empty.
    """
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    marked = F.regexp_replace(words, f"(?<= )(?:{'|'.join(ANCHORS)}) ", MARK)
    chain = f"(?=([^ ]+(?: [^ ]+){{0,{CHAIN_WORDS - 1}}}))"
    spots = F.regexp_extract_all(marked, F.lit(MARK + chain), F.lit(1))
    every = F.regexp_extract_all(words, F.lit("(?<= )" + chain), F.lit(1))
    chains = F.when(F.size(spots) > 0, spots).when(F.size(every) > 0, every).otherwise(F.array(text))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, MARK, "")))))


def fingerprint_text(signatures: str | Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each chain."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def length_class(signatures: Column, least: float = LEAST_LIKENESS) -> Column:
    """Sets in classes that are not neighbours have a similarity below ``least``."""
    return F.floor(F.log(F.size(signatures).cast("double")) / math.log(1 / least))


def likeness(one: str, other: str, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two fingerprints, or 0 where their lengths alone keep it below ``least``."""
    one, other = F.col(one), F.col(other)
    shared = F.size(F.array_intersect(one, other)).cast("double")
    near = F.abs(length_class(one, least) - length_class(other, least)) <= 1
    return F.when(near, shared / (F.size(one) + F.size(other) - shared)).otherwise(0.0)
