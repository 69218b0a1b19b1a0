"""Named jobs.  Each takes ``(spark, folder)``, reads the raw tables of that
folder and returns a DataFrame; jobs with sinks write under the session's
shared folder and return what they wrote, read back."""
