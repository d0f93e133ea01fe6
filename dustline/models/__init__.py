"""Statistical and machine learning models.

All passes over the data run in Spark. Only model parameters, or the bounded-size summaries used
to fit them, are collected to the driver.
"""
