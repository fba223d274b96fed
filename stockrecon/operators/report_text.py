"""The Korean report of each snapshot pair, in one fixed wording.

Readers and programs compare these texts, so the wording never changes and every figure is
rounded from its exact quotient, half to even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.functions.formatting import fixed
from stockrecon.operators.report import direction_tables

TITLE = "재고 일치율 변동 분석 (%s)"

OVERVIEW = """**기준일:** %s ~ %s

## 📈 개요

| 지표 | 값 |
|------|-----|
| 총 상품 수 | %d개 |
| 변동 상품 | %d개 |
| 변동 비율 | %s%% |
| 평균 변동폭 | %s%% |
| 최대 변동 | %s%% |
| 최소 변동 | %s%% |

## 🔄 변동 분석

### 변동 방향
- **증가** (일치율 상승): %d개
- **감소** (일치율 하락): %d개
"""

TABLE = """
### %s (%d개)

| No | 상품코드 | 일치율(어제) | 일치율(오늘) | 변동 | CMS재고 | CMS변동 | WMS수량 | WMS변동 |
|---:|:---------|-------------:|-------------:|-----:|--------:|--------:|--------:|--------:|
%s
"""

INCREASES, DECREASES = "📈 일치율 증가", "📉 일치율 감소"

NO_CHANGES = """
✅ **변동 상품 없음** - 재고가 정상입니다.
"""


def quotient(numerator: Column, denominator: Column, digits: int) -> Column:
    """A quotient of whole numbers, neither negative, as text with ``digits`` decimals; 0 over 0 is 0."""
    unit = 10 ** digits
    scaled, below = numerator * F.lit(unit), F.greatest(denominator, F.lit(1))
    whole = F.call_function("div", scaled, below)
    rest = (scaled - whole * below) * 2
    up = (rest > below) | ((rest == below) & (whole % 2 == 1))
    rounded = whole + up.cast("bigint")
    return F.format_string(f"%d.%0{digits}d", F.call_function("div", rounded, F.lit(unit)), rounded % unit)


def report_texts(summary: DataFrame, changed: DataFrame, lines: DataFrame, pair: Sequence[str]) -> DataFrame:
    """``title`` and ``body`` for each pair in ``summary``, those without changes included."""
    tenths = F.sum((F.col("change_abs").cast("decimal(20,1)") * 10).cast("bigint")).alias("tenths")
    figures = (summary.join(changed.groupBy(*pair).agg(tenths), list(pair), "left")
               .join(direction_tables(lines, pair), list(pair), "left"))

    def minute(c: str) -> Column:
        return F.date_format(c, "yyyy-MM-dd HH:mm")

    def table(heading: str, count: str, rows: str) -> Column:
        return F.when(F.col(count) > 0, F.format_string(TABLE, F.lit(heading), count, rows)).otherwise("")

    overview = F.format_string(
        OVERVIEW, minute("prev_snapshot_ts"), minute("snapshot_ts"), "compared", "changed",
        quotient(F.col("changed") * 100, F.col("compared"), 1),
        quotient(F.coalesce("tenths", F.lit(0)), F.col("changed") * 10, 2),
        fixed(F.col("max_change"), 2), fixed(F.col("min_change"), 2), "increases", "decreases")
    details = F.when(F.col("changed") > 0, F.concat(
        table(INCREASES, "increases", "inc_rows"), table(DECREASES, "decreases", "dec_rows"))).otherwise(NO_CHANGES)
    return figures.select(*pair, F.format_string(TITLE, F.date_format("snapshot_ts", "yyyy-MM-dd")).alias("title"),
                          F.concat(overview, details).alias("body"))
