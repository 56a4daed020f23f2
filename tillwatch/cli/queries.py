"""CLI commands for predefined queries."""

from tillwatch.cli.call import CommandContext, Command
from tillwatch.errors import InputError
from tillwatch.queries.catalog import all_queries
from tillwatch.sources.outputs import Output, publish


def _list_queries(call: CommandContext) -> dict[str, str]:
    """List the predefined queries and their descriptions."""
    return {name: query.__doc__ for name, query in all_queries().items()}


def _run_query(call: CommandContext) -> Output:
    """Run a predefined query with the default settings and write its result."""
    query = all_queries().get(call.args.query)
    if query is None:
        raise InputError(f"no such query: {call.args.query}")
    if call.args.set:
        raise InputError("ready-made queries take no settings")
    with publish(call.spark, call.args.output) as output:
        result_df = output.write_table(query(call.spark, call.args.data))
        output.write_report(
            {"rows": result_df.count(), "columns": dict(result_df.dtypes)}
        )
    return output


QUERY_COMMANDS = {
    "queries": Command(_list_queries, []),
    "query": Command(_run_query, ["query", "data", "output"]),
}
