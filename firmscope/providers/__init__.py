"""External calls from Spark tasks: website fetches and language model requests.

Calls only produce log entries. The logs are persisted before any downstream processing, so a
retried task can repeat a call but can never change a result that was already used.
"""
