"""IRIs with a fixed meaning in RDF, written in N-Triples spelling."""

RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"

# XML Schema namespace, used to type bare Turtle numbers and booleans.
XSD = "http://www.w3.org/2001/XMLSchema#"
XSD_INTEGER = f"<{XSD}integer>"
XSD_DECIMAL = f"<{XSD}decimal>"
XSD_DOUBLE = f"<{XSD}double>"
XSD_BOOLEAN = f"<{XSD}boolean>"
XSD_STRING = f"<{XSD}string>"

# The datatype of every literal with a language tag.
RDF_LANG_STRING = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#langString>"

# RDF Schema: how classes and properties relate.
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
RDFS_SUBCLASS = f"<{RDFS}subClassOf>"
RDFS_SUBPROPERTY = f"<{RDFS}subPropertyOf>"
RDFS_DOMAIN = f"<{RDFS}domain>"
RDFS_RANGE = f"<{RDFS}range>"
