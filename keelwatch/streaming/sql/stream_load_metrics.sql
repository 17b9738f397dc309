FROM {{read_load_throughput}}
