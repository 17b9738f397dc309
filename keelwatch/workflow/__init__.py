"""The application's write rules, applied to request queues in bulk.

A queue is processed in four stages. `facts` enriches each request with stored data about its user and target,
`rules` validates it against those facts, `effects` converts accepted requests into rows, and `ledger` commits
the rows atomically with their audit events. The jobs are in `batch`, which validates one request type against a
snapshot of the tables, and in `replay`, which validates each request against the state produced by earlier ones.
"""
