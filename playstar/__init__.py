"""playstar: a Spark-native star-schema warehouse for music-streaming activity.

Raw JSON event logs and song metadata are bulk-loaded into typed staging
tables, turned into a songplays fact with users, songs, artists and time
dimensions, and analysed with DataFrame jobs.  Everything runs as Spark
DataFrame / SQL / Structured Streaming plans.
"""

__version__ = "0.1.0"
