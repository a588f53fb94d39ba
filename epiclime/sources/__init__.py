"""Where data comes from and goes to.

``tables`` reads the raw inputs (Parquet copies or headed CSV uploads),
``storage`` holds the zone layout and the sinks, ``api`` requests and parses
the daily weather service's responses.
"""
