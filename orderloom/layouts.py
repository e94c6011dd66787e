"""Field definitions for each feed file, in output order.

Headers must match what downstream consumers parse exactly, including inconsistent case and spacing.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A feed column, populated from the line column ``name`` or ``copies``, or from a constant."""

    header: str
    name: str
    copies: str | None = None
    constant: str | None = None


Layout = tuple[Field, ...]

_INVOICE_AND_ADDRESSES = (
    Field("Date", "order_date"),
    Field("Invoice Number", "invoice_no"),
    Field("Invoice to Name", "bill_name"),
    Field("Invoice To Address 1", "bill_address_1"),
    Field("Invoice to Address 2", "bill_address_2"),
    Field("Invoice To Address 3", "bill_address_3", constant=""),
    Field("Invoice To City", "bill_city"),
    Field("Invoice To State", "bill_state"),
    Field("Invoice To PostalCode", "bill_postcode"),
    Field("Invoice To Country", "bill_country"),
    Field("Ship To Name", "ship_name"),
    Field("Ship To Address1", "ship_address_1"),
    Field("Ship To Address2", "ship_address_2"),
    Field("Ship To Address 3", "ship_address_3", constant=""),
    Field("Ship To City", "ship_city"),
    Field("Ship To State", "ship_state"),
    Field("Ship To PostalCode", "ship_postcode"),
    Field("Ship To Country", "ship_country"),
)
_CONTACT = (Field("Email", "email"), Field("Phone", "telephone"))


def _item_fields(item_column: str, price_header: str) -> Layout:
    return (
        Field("PO Number", "po_number", constant=""),
        Field("Ship Date", "ship_date", constant=""),
        Field("Ship Via", "shipping_method"),
        Field("Qty", "quantity"),
        Field("Item", item_column),
        Field("Description", "description"),
        Field(price_header, "price"),
        Field("Amount", "amount"),
        Field("Tax", "item_tax"),
    )


US_WAREHOUSE = (
    *_INVOICE_AND_ADDRESSES,
    *_item_fields("warehouse_sku", "Price"),
    Field("CustomerNum", "customer_id"),
)
CA_WAREHOUSE = (
    *_INVOICE_AND_ADDRESSES,
    *_CONTACT,
    *_item_fields("warehouse_sku", "Price Each"),
)
US_MERCHANT = (
    *_INVOICE_AND_ADDRESSES,
    *_CONTACT,
    *_item_fields("model", "Price Each"),
    Field("Coupon", "coupon_code"),
    Field("Affiliate Amount", "affiliate_amount"),
)
CA_MERCHANT = (
    *_INVOICE_AND_ADDRESSES,
    *_CONTACT,
    *_item_fields("model", "Price Each"),
    Field("Coupon", "coupon_code"),
    Field("TaxCode", "tax_code"),
    Field("Affiliate Amount", "affiliate_amount"),
)


def build_payments_layout(bank_code: str) -> Layout:
    """Build the payments layout. Only the credited account (``bank_code``) varies by store."""
    return (
        Field("OrderID", "invoice_no"),
        Field("OrderDate", "order_date"),
        Field("ISBN/UPC", "model"),
        Field("QtyOrdered", "quantity"),
        Field("ListPrice", "price"),
        Field("Net Price", "amount"),
        Field("ShipVia", "shipping_method"),
        Field("ShipCost", "shipping_fee"),
        Field("TaxAmt", "order_tax"),
        Field("OrderTot", "order_total"),
        Field("TaxCode", "tax_code"),
        Field("Source code", "source_code", constant="WEB"),
        Field("list code", "list_code", constant=""),
        Field("comments", "status"),
        Field("Bill2ID", "customer_id"),
        Field("Bill2Name", "payer_name"),
        Field("Bill2addr1", "bill_address_1"),
        Field("Bill2addr2", "bill_address_2"),
        Field("Bill2city", "bill_city"),
        Field("bill2state", "bill_state"),
        Field("bill2zip", "bill_postcode"),
        Field("bill2country", "bill_country"),
        Field("bill2phone", "telephone"),
        Field("bill2email", "email"),
        Field("ship2id", "ship_customer_id", copies="customer_id"),
        Field("ship2name", "ship_last_name"),
        Field("ship2first", "ship_first_name"),
        Field("ship2addr1", "ship_address_1"),
        Field("ship2addr2", "ship_address_2"),
        Field("ship2city", "ship_city"),
        Field("ship2state", "ship_state"),
        Field("ship2zip", "ship_postcode"),
        Field("ship2country", "ship_country"),
        Field("ship2phone", "ship_telephone", copies="telephone"),
        Field("ship2email", "ship_email", copies="email"),
        Field("cctype", "card_type"),
        Field("ccnum", "card_last4"),
        Field("ccexp", "card_expiry"),
        Field("ccamt", "card_amount", copies="order_total"),
        Field("group", "customer_group", constant=""),
        Field("payment_flag", "payment_flag"),
        Field("bank_code", "bank_code", constant=bank_code),
    )
