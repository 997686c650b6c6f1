"""playstar: a listening-log warehouse on Spark.

Loads a music service's JSON listening logs and song catalogue into typed
staging tables, builds a star schema (songplays fact; users, songs, artists
and times dimensions) and reports on it, all as Spark DataFrame jobs.
"""
