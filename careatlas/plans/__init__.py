"""The batch jobs and reports.

A job takes a session and a data folder and returns a DataFrame. One that stores or exports something also
takes ``out_dir``; without it, the job makes a trial run into scratch space that lasts as long as the session.
"""
