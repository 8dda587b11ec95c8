"""matchpulse: social-media engagement analytics for scheduled football matches on Spark.

The library builds a match dimension from fixture and team feeds, attributes posts to
matches by keyword, labels them by topic, language and sentiment, and derives windowed
match statistics, influencer lists, rankings and historical reports.  Every transformation
is a DataFrame-to-DataFrame function, so the same code serves batch tables and Structured
Streaming queries.
"""

__version__ = "0.1.0"
