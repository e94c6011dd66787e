"""Per-store export configuration."""

from collections.abc import Mapping
from dataclasses import dataclass

from orderloom import layouts
from orderloom.layouts import Layout

PROCESSING = "wc-processing"
COMPLETED = "wc-completed"
REFUNDED = "wc-refunded"
CANCELLED = "wc-cancelled"
FAILED = "wc-failed"
PAID_STATUSES = (PROCESSING, COMPLETED)

WAREHOUSE = "warehouse"
MERCHANT = "merchant"
PAYMENTS = "payments"


@dataclass(frozen=True)
class StoreProfile:
    """A store's export settings.

    Attributes:
        code: Store code, used as its directory name in an archive.
        invoice_prefix: Prefix added to the order id to form invoice numbers.
        goods_statuses: Order statuses included in the warehouse and merchant feeds.
        payment_statuses: Order statuses included in the payments feed.
        prefers_variation_sku: Whether the variation SKU overrides the product SKU as item code.
        cuts_sku_terms: Whether to strip the subscription terms after the slash from item codes.
        packaging: Items that the warehouse adds to each retail order, in pick order.
        picks_shipping_lines: Whether the warehouse feed includes shipping charges.
        legacy_records_subscriptions: Whether the legacy rules record subscription lines.
        layouts: The file layout of each feed.
        shipping_method: The carrier service written on every line.
        max_file_bytes: Maximum feed file size, exceeded only if a header plus one record is larger.
    """

    code: str
    invoice_prefix: str
    goods_statuses: tuple[str, ...]
    payment_statuses: tuple[str, ...]
    prefers_variation_sku: bool
    cuts_sku_terms: bool
    packaging: tuple[str, ...]
    picks_shipping_lines: bool
    legacy_records_subscriptions: bool
    layouts: Mapping[str, Layout]
    shipping_method: str = "upsground"
    max_file_bytes: int = 64 << 20

    @property
    def exported_statuses(self) -> tuple[str, ...]:
        """The order statuses included in at least one feed."""
        return tuple(dict.fromkeys(self.goods_statuses + self.payment_statuses))


US = StoreProfile(
    code="US",
    invoice_prefix="WUS-",
    goods_statuses=PAID_STATUSES,
    payment_statuses=PAID_STATUSES,
    prefers_variation_sku=True,
    cuts_sku_terms=True,
    packaging=("COL-4000", "Retail Shipper"),
    picks_shipping_lines=False,
    legacy_records_subscriptions=True,
    layouts={
        WAREHOUSE: layouts.US_WAREHOUSE,
        MERCHANT: layouts.US_MERCHANT,
        PAYMENTS: layouts.build_payments_layout("HSBC Bank"),
    },
)

CA = StoreProfile(
    code="CA",
    invoice_prefix="WCA-",
    goods_statuses=(PROCESSING,),
    payment_statuses=PAID_STATUSES,
    prefers_variation_sku=False,
    cuts_sku_terms=False,
    packaging=("Retail Shipper",),
    picks_shipping_lines=True,
    legacy_records_subscriptions=False,
    layouts={
        WAREHOUSE: layouts.CA_WAREHOUSE,
        MERCHANT: layouts.CA_MERCHANT,
        PAYMENTS: layouts.build_payments_layout("HSBC CDN Account"),
    },
)

PROFILES = {profile.code: profile for profile in (US, CA)}
