"""kfoodtext: Spark jobs for Korean food-safety news.

Ingest raw article exports, tag parts of speech, label foods, hazards and
places from a lexicon, and report on them, as DataFrame plans that Spark
optimises and runs at any scale.
"""

__version__ = "0.1.0"
