"""touchline: football match analytics on Spark.

Raw provider data (event-feed matches and events, a results CSV, a fixture
feed and daily API envelopes) is refined into bronze, silver and gold tables;
on top of those sit reports, model evaluation, playing-style clustering and
the expected-goals and match-outcome models.  Every operator is a function
from DataFrames (or Columns) to a DataFrame, so the whole chain stays one lazy
Spark plan until a job writes it.
"""

__version__ = "0.1.0"
