"""IRIs and defaults shared by the jobs.

The graph store and the abstracts dump use full IRIs; these constants name the few
predicates the jobs treat specially.  Every job takes them as parameters with these
defaults, so a graph with other vocabularies can be processed unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

# Standard RDF / RDFS / OWL / XSD namespaces and the knowledge-base ontology namespace.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
ONTOLOGY = "http://kb.invalid/ontology/"
RESOURCE = "http://kb.invalid/resource/"

LABEL = RDFS + "label"
TYPE = RDF + "type"
SEE_ALSO = RDFS + "seeAlso"
ABSTRACT = ONTOLOGY + "abstract"
WIKI_LINK = ONTOLOGY + "wikiPageWikiLink"
BIRTH_PLACE = ONTOLOGY + "birthPlace"

# Default node for the one-subject lookups.
DEFAULT_NODE = RESOURCE + "Ardenmoor"

# Language preferred when one label or abstract has to be picked.
PREFERRED_LANG = "en"

# Subjects per page in the paged extraction job.
PAGE_SIZE = 50


@dataclass(frozen=True)
class Vocab:
    """Predicates with a special meaning in extraction."""

    label: str = LABEL
    type: str = TYPE
    abstract: str = ABSTRACT
    link: str = WIKI_LINK
    see_also: str = SEE_ALSO
    preferred_lang: str = PREFERRED_LANG


DEFAULT = Vocab()

TRIPLE_COLUMNS = ["subj", "pred", "obj", "obj_kind", "lang", "datatype"]
RELATION_COLUMNS = ["leftcsv", "entity", "rightcsv", "relation", "subject"]
