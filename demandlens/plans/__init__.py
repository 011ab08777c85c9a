"""The monthly review as a DAG of operators, and the restartable jobs that publish it."""
