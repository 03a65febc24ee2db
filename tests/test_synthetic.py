from datetime import date

import numpy as np
import pytest

from tests.support import rows
from tillwise.schema import SALE_TYPES
from tillwise.sources.synthetic import AGE_BANDS, PRODUCT_CATEGORIES, generate_sales


def test_synthetic_sales_match_expected_distributions(spark):
    sales_df = generate_sales(spark, 30_000)
    assert dict(sales_df.dtypes) == SALE_TYPES
    sales_pdf = sales_df.toArrow().to_pandas()
    assert sorted(sales_pdf.id) == list(range(1, 30_001)) and sales_pdf.notna().all(
        axis=None
    )
    assert (sales_pdf.sale_date.min(), sales_pdf.sale_date.max()) == (
        date(2023, 1, 1),
        date(2024, 12, 30),
    )
    assert sales_pdf.sale_time.between("08:00:00", "21:59:59").all()
    assert sales_pdf.customer_id.between(1001, 9999).all()
    assert (sales_pdf.gender == "Female").mean() == pytest.approx(0.5, abs=0.01)
    assert np.allclose(
        sales_pdf.total_sale, sales_pdf.quantity * sales_pdf.price_per_unit
    )
    for min_age, max_age, percentage in AGE_BANDS:
        assert sales_pdf.age.between(min_age, max_age).mean() == pytest.approx(
            percentage / 100, abs=0.01
        )
    for category, min_price, max_price, max_quantity, margin in PRODUCT_CATEGORIES:
        category_pdf = sales_pdf[sales_pdf.category == category]
        assert len(category_pdf) == pytest.approx(3000, rel=0.1)
        assert category_pdf.price_per_unit.between(min_price, max_price).all()
        assert set(category_pdf.quantity) == set(range(1, max_quantity + 1))
        assert np.allclose(
            category_pdf.cogs,
            category_pdf.price_per_unit * (1 - margin),
            rtol=0,
            atol=0.00501,
        )


def test_generated_sale_depends_only_on_id_and_seed(spark):
    baseline_rows = sorted(rows(generate_sales(spark, 20)))
    assert baseline_rows == sorted(rows(generate_sales(spark, 500)))[:20]
    assert baseline_rows != sorted(rows(generate_sales(spark, 20, seed=1)))
