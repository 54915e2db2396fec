"""DataFrame -> DataFrame operators. None of them reads or writes storage or starts a
session; the jobs in ``tickstats.plans`` and ``tickstats.streaming`` wire them to sources
and sinks."""
