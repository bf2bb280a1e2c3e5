"""SQL expressions that treat unparseable values as null, regardless of the session's ANSI setting.

Spark resolves implicit casts, and whether an operation may raise, when it analyses an expression.
It is therefore enough to analyse it in a cloned session with ANSI mode disabled. The caller's
session is never modified, so other queries and threads are not affected. PySpark has no API for
moving a plan between sessions, so this module uses the JVM objects directly.
"""

from pyspark.sql import DataFrame

from plumbline.functions.numbers import NUMBER_PATTERN

_NUMERIC_TYPES = ("integer", "long", "double")


def with_non_ansi_column(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column with ANSI mode off: ``AGE < 15`` is true for the string ``14.9`` and null for ``forty``."""
    spark = df.sparkSession
    jvm = spark._jvm
    non_ansi_session = spark._jsparkSession.cloneSession()
    non_ansi_session.conf().set("spark.sql.ansi.enabled", "false")
    create_dataset = jvm.org.apache.spark.sql.classic.Dataset.ofRows
    non_ansi_df = DataFrame(
        create_dataset(non_ansi_session, df._jdf.queryExecution().analyzed()), spark
    )
    plan = (
        non_ansi_df.selectExpr("*", f"{sql} AS {name}")._jdf.queryExecution().analyzed()
    )
    columns = plan.projectList()
    if "cast(" in columns.last().toString():
        columns = columns.dropRight(1).appended(
            _guard_numeric_casts(columns.last(), jvm)
        )
        plan = plan.copy(columns, plan.child())
    return DataFrame(create_dataset(spark._jsparkSession, plan), spark)


def _guard_numeric_casts(expression, jvm):
    """Add a regex guard to each string-to-number cast, which would otherwise accept ``.``, ``1d`` or ``NaN``."""
    children = expression.children()
    new_children = [
        _guard_numeric_casts(children.apply(i), jvm) for i in range(children.size())
    ]
    if not new_children:
        return expression
    is_numeric_cast = (
        expression.nodeName() == "Cast"
        and expression.dataType().typeName() in _NUMERIC_TYPES
    )
    if is_numeric_cast and new_children[0].dataType().typeName() == "string":
        catalyst = jvm.org.apache.spark.sql.catalyst
        literals = map(
            catalyst.parser.CatalystSqlParser().parseExpression,
            (f"r'{NUMBER_PATTERN}'", "0"),
        )
        new_children = [catalyst.expressions.RegExpExtract(new_children[0], *literals)]
    return expression.withNewChildren(jvm.PythonUtils.toSeq(new_children))
