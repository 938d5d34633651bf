"""Field layouts of the delivered files."""

# The 20 fields of an address line in file order, with the declared width of each.
FIELD_WIDTHS = (
    ("nba", 1), ("oi", 16), ("qua", 1), ("lan", 2), ("rbz", 1), ("krs", 2), ("gmd", 3),
    ("ott", 4), ("sss", 5), ("hnr", 100), ("adz", 100), ("eee", 12), ("nnn", 12),
    ("stn", 255), ("plz", 5), ("onm", 255), ("zon", 255), ("pot", 255), ("str", 255), ("void", 1),
)
ADDRESS_FIELDS = tuple(name for name, _ in FIELD_WIDTHS)
