"""postwatch: brand monitoring of social posts on Spark.

DataFrame operators shared by batch jobs and Structured Streaming: filter by
keyword, language and blocked terms; extract entities; score sentiment from
word lists; measure reply latency; keep repost totals current; count volume
per minute and trending hashtags; train and apply sentiment models.
"""

__version__ = "0.1.0"
